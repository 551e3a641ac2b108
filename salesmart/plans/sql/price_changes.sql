-- Product price changes between consecutive succeeded runs.
WITH ok AS (SELECT run_id, lag(run_id) OVER (ORDER BY run_id) AS prev FROM load_runs WHERE status = 'succeeded'),
d AS (SELECT DISTINCT * FROM products WHERE ProductId IS NOT NULL AND run_id IN (SELECT run_id FROM ok)),
u AS (SELECT * FROM d WHERE (run_id, ProductId) IN (SELECT (run_id, ProductId) FROM d GROUP BY run_id, ProductId HAVING count(*) = 1))
SELECT n.ProductId, n.run_id, o.UnitPrice AS old_price, n.UnitPrice AS new_price
FROM u n JOIN ok ON ok.run_id = n.run_id JOIN u o ON o.run_id = ok.prev AND o.ProductId = n.ProductId
WHERE o.UnitPrice IS DISTINCT FROM n.UnitPrice
