-- needs: latest_copy
-- Buying customers and revenue per Active flag.
SELECT c.Active, count(DISTINCT c.CustomerId) AS customers, CAST(sum(p.UnitPrice * l4.Quantity) AS BIGINT) AS revenue
FROM l4 JOIN o4 o ON l4.OrderId = o.OrderId JOIN c4 c ON o.CustomerId = c.CustomerId
        JOIN p4 p ON l4.ProductId = p.ProductId
GROUP BY 1
