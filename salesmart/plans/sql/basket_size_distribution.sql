-- needs: latest_copy
-- Orders by number of distinct products.
SELECT basket_size, count(*) AS orders FROM (
  SELECT l4.OrderId, count(DISTINCT l4.ProductId) AS basket_size
  FROM l4 JOIN o4 o ON l4.OrderId = o.OrderId GROUP BY 1)
WHERE basket_size >= 1 GROUP BY 1
