-- needs: latest_copy
-- Per order: lines, units and value; unknown products leave the price NULL.
SELECT o.OrderId, o.CustomerId, o.OrderDate, count(*) AS lines, CAST(sum(l4.Quantity) AS BIGINT) AS units,
       CAST(sum(p.UnitPrice * l4.Quantity) AS BIGINT) AS order_value
FROM l4 JOIN o4 o ON l4.OrderId = o.OrderId LEFT JOIN p4 p ON l4.ProductId = p.ProductId
GROUP BY 1, 2, 3
