-- needs: latest_copy
-- Monthly revenue with the previous calendar month's revenue and growth.
WITH m AS (
  SELECT date_trunc('month', o.OrderDate)::DATE AS order_month, CAST(sum(p.UnitPrice * l4.Quantity) AS BIGINT) AS revenue
  FROM l4 JOIN o4 o ON l4.OrderId = o.OrderId JOIN p4 p ON l4.ProductId = p.ProductId
  WHERE o.OrderDate IS NOT NULL GROUP BY 1)
SELECT m.order_month, m.revenue, pm.revenue AS prev_revenue,
       CASE WHEN pm.revenue <> 0 THEN CAST(m.revenue - pm.revenue AS DOUBLE) / CAST(pm.revenue AS DOUBLE) END AS growth
FROM m LEFT JOIN m pm ON pm.order_month = (m.order_month - INTERVAL 1 MONTH)::DATE
