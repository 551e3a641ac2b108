-- Matched, unmatched and NULL references per foreign key of the latest copy (distinct rows).
WITH latest AS (SELECT max(run_id) AS run_id FROM load_runs WHERE status = 'succeeded'),
c AS (SELECT DISTINCT * EXCLUDE (run_id) FROM customers WHERE run_id = (SELECT run_id FROM latest)),
p AS (SELECT DISTINCT * EXCLUDE (run_id) FROM products WHERE run_id = (SELECT run_id FROM latest)),
o AS (SELECT DISTINCT * EXCLUDE (run_id) FROM order_headers WHERE run_id = (SELECT run_id FROM latest)),
l AS (SELECT DISTINCT * EXCLUDE (run_id) FROM order_lines WHERE run_id = (SELECT run_id FROM latest))
SELECT 'order_lines.OrderId' AS relation,
       count(*) FILTER (WHERE OrderId IN (SELECT OrderId FROM o WHERE OrderId IS NOT NULL)) AS matched,
       count(*) FILTER (WHERE OrderId IS NOT NULL AND OrderId NOT IN (SELECT OrderId FROM o WHERE OrderId IS NOT NULL)) AS unmatched,
       count(*) FILTER (WHERE OrderId IS NULL) AS null_refs FROM l
UNION ALL
SELECT 'order_lines.ProductId',
       count(*) FILTER (WHERE ProductId IN (SELECT ProductId FROM p WHERE ProductId IS NOT NULL)),
       count(*) FILTER (WHERE ProductId IS NOT NULL AND ProductId NOT IN (SELECT ProductId FROM p WHERE ProductId IS NOT NULL)),
       count(*) FILTER (WHERE ProductId IS NULL) FROM l
UNION ALL
SELECT 'order_headers.CustomerId',
       count(*) FILTER (WHERE CustomerId IN (SELECT CustomerId FROM c WHERE CustomerId IS NOT NULL)),
       count(*) FILTER (WHERE CustomerId IS NOT NULL AND CustomerId NOT IN (SELECT CustomerId FROM c WHERE CustomerId IS NOT NULL)),
       count(*) FILTER (WHERE CustomerId IS NULL) FROM o
