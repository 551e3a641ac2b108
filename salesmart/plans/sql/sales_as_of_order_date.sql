-- needs: latest_copy
-- Each version is looked up by itself: the latest one landed by the order date, else the earliest.
WITH sr AS (SELECT run_id, CAST(started_at AT TIME ZONE 'UTC' AS DATE) AS day FROM load_runs WHERE status = 'succeeded'),
pr AS (SELECT DISTINCT ProductId, Name, ManufacturedCountry, WeightGrams, UnitPrice, run_id FROM products
       WHERE ProductId IS NOT NULL AND run_id IN (SELECT run_id FROM sr)),
pv AS (SELECT ProductId, run_id, any_value(day) AS day, max(UnitPrice) AS UnitPrice FROM pr JOIN sr USING (run_id)
       GROUP BY 1, 2 HAVING count(*) = 1),
cr AS (SELECT DISTINCT CustomerId, Active, Name, Address, City, Country, Email, run_id FROM customers
       WHERE CustomerId IS NOT NULL AND run_id IN (SELECT run_id FROM sr)),
cv AS (SELECT CustomerId, run_id, any_value(day) AS day, max(City) AS City, max(Country) AS Country, bool_or(Active) AS Active
       FROM cr JOIN sr USING (run_id) GROUP BY 1, 2 HAVING count(*) = 1),
x AS (SELECT l4.*, o4.OrderDate, o4.CustomerId FROM l4 JOIN o4 ON l4.OrderId = o4.OrderId),
d AS (SELECT x.*,
        coalesce((SELECT max(run_id) FROM pv WHERE pv.ProductId = x.ProductId AND pv.day <= x.OrderDate),
                 (SELECT min(run_id) FROM pv WHERE pv.ProductId = x.ProductId)) AS p_run,
        coalesce((SELECT max(run_id) FROM cv WHERE cv.CustomerId = x.CustomerId AND cv.day <= x.OrderDate),
                 (SELECT min(run_id) FROM cv WHERE cv.CustomerId = x.CustomerId)) AS c_run
      FROM x)
SELECT d.SaleId, d.OrderId, d.OrderDate, d.CustomerId, cv.City, cv.Country, cv.Active, d.ProductId, pv.UnitPrice, d.Quantity,
       pv.UnitPrice * d.Quantity AS Amount
FROM d JOIN pv ON pv.ProductId = d.ProductId AND pv.run_id = d.p_run
     LEFT JOIN cv ON cv.CustomerId = d.CustomerId AND cv.run_id = d.c_run
