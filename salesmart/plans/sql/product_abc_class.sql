-- needs: latest_copy
-- ABC class by cumulative revenue share.
WITH r AS (
  SELECT p.ProductId, CAST(sum(p.UnitPrice * l4.Quantity) AS BIGINT) AS revenue
  FROM l4 JOIN o4 o ON l4.OrderId = o.OrderId JOIN p4 p ON l4.ProductId = p.ProductId
  GROUP BY 1 HAVING sum(p.UnitPrice * l4.Quantity) > 0),
c AS (SELECT ProductId, revenue,
             CAST(sum(revenue) OVER (ORDER BY revenue DESC, ProductId ROWS UNBOUNDED PRECEDING) AS DOUBLE)
             / CAST(sum(revenue) OVER () AS DOUBLE) AS cum_share FROM r)
SELECT ProductId, revenue, cum_share,
       CASE WHEN cum_share <= 0.8 THEN 'A' WHEN cum_share <= 0.95 THEN 'B' ELSE 'C' END AS abc
FROM c
