-- needs: latest_copy
-- Orders, lines, units and revenue per order month.
SELECT date_trunc('month', o.OrderDate)::DATE AS order_month, count(DISTINCT l4.OrderId) AS orders,
       count(*) AS lines, CAST(sum(l4.Quantity) AS BIGINT) AS units,
       CAST(sum(p.UnitPrice * l4.Quantity) AS BIGINT) AS revenue
FROM l4 JOIN o4 o ON l4.OrderId = o.OrderId JOIN p4 p ON l4.ProductId = p.ProductId
GROUP BY 1
