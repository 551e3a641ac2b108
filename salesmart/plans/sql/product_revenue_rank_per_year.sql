-- needs: latest_copy
-- Top five products by revenue per order year, ties kept.
WITH r AS (
  SELECT CAST(year(o.OrderDate) AS INTEGER) AS Order_Year, p.ProductId, p.Name,
         CAST(sum(p.UnitPrice * l4.Quantity) AS BIGINT) AS revenue
  FROM l4 JOIN o4 o ON l4.OrderId = o.OrderId JOIN p4 p ON l4.ProductId = p.ProductId
  WHERE o.OrderDate IS NOT NULL GROUP BY 1, 2, 3)
SELECT * FROM (SELECT Order_Year, ProductId, Name, revenue,
                      CAST(rank() OVER (PARTITION BY Order_Year ORDER BY revenue DESC) AS INTEGER) AS rank
               FROM r WHERE revenue IS NOT NULL)
WHERE rank <= 5
