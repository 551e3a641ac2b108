-- needs: latest_copy
-- The median by position in the sorted list of all sizes of a product.
WITH typical AS (
  SELECT ProductId, list_sort(list(abs(Quantity)))[CAST((count(*) + 1) // 2 AS BIGINT)] AS typical_size
  FROM l4 WHERE ProductId IS NOT NULL AND Quantity != 0 GROUP BY ProductId)
SELECT l4.SaleId, l4.OrderId, l4.ProductId, l4.Quantity, t.typical_size, p4.UnitPrice * l4.Quantity AS Amount
FROM l4 JOIN typical t ON l4.ProductId = t.ProductId LEFT JOIN p4 ON l4.ProductId = p4.ProductId
WHERE abs(l4.Quantity) > 10 * t.typical_size
