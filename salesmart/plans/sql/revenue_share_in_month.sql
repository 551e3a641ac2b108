-- needs: latest_copy
-- Each product's share of its month's revenue.
WITH r AS (
  SELECT date_trunc('month', o.OrderDate)::DATE AS order_month, l4.ProductId,
         CAST(sum(p.UnitPrice * l4.Quantity) AS BIGINT) AS revenue
  FROM l4 JOIN o4 o ON l4.OrderId = o.OrderId JOIN p4 p ON l4.ProductId = p.ProductId
  WHERE o.OrderDate IS NOT NULL
  GROUP BY 1, 2 HAVING sum(p.UnitPrice * l4.Quantity) IS NOT NULL)
SELECT order_month, ProductId, revenue,
       CASE WHEN sum(revenue) OVER (PARTITION BY order_month) <> 0
            THEN CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY order_month) AS DOUBLE) END AS share
FROM r
