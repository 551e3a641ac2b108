-- needs: latest_copy
-- Customers ranked 10 or better by all-time revenue, ties kept.
WITH r AS (
  SELECT c.CustomerId, c.Name, CAST(sum(p.UnitPrice * l4.Quantity) AS BIGINT) AS revenue
  FROM l4 JOIN o4 o ON l4.OrderId = o.OrderId JOIN c4 c ON o.CustomerId = c.CustomerId
          JOIN p4 p ON l4.ProductId = p.ProductId
  GROUP BY 1, 2)
SELECT * FROM (SELECT CustomerId, Name, revenue, CAST(rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS rank
               FROM r WHERE revenue IS NOT NULL)
WHERE rank <= 10
