-- needs: latest_copy
-- Revenue per order year at first-load prices and at current prices.
WITH first_run AS (SELECT min(run_id) AS run_id FROM load_runs WHERE status = 'succeeded'),
p_one AS (SELECT DISTINCT ProductId, Name, ManufacturedCountry, WeightGrams, UnitPrice FROM products
          WHERE run_id = (SELECT run_id FROM first_run)),
p1 AS (SELECT * FROM p_one WHERE ProductId IN (SELECT ProductId FROM p_one GROUP BY ProductId HAVING count(*) = 1))
SELECT CAST(year(o.OrderDate) AS INTEGER) AS Order_Year,
       CAST(sum(p1.UnitPrice * l4.Quantity) AS BIGINT) AS revenue_first,
       CAST(sum(p4.UnitPrice * l4.Quantity) AS BIGINT) AS revenue_current,
       CAST(sum(p4.UnitPrice * l4.Quantity) - sum(p1.UnitPrice * l4.Quantity) AS BIGINT) AS difference
FROM l4 JOIN o4 o ON l4.OrderId = o.OrderId
        LEFT JOIN p1 ON l4.ProductId = p1.ProductId
        LEFT JOIN p4 ON l4.ProductId = p4.ProductId
GROUP BY 1
