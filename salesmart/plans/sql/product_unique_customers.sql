-- needs: latest_copy
-- Per product, distinct known customers who bought it.
SELECT p.ProductId, p.Name, count(DISTINCT c.CustomerId) AS customer_count
FROM l4 JOIN o4 o ON l4.OrderId = o.OrderId
        JOIN c4 c ON o.CustomerId = c.CustomerId
        JOIN p4 p ON l4.ProductId = p.ProductId
GROUP BY 1, 2
