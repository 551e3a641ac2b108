-- Keys earlier succeeded runs landed that the latest succeeded run no longer holds.
WITH ok AS (SELECT run_id FROM load_runs WHERE status = 'succeeded'),
latest AS (SELECT max(run_id) AS run_id FROM ok),
k AS (
  SELECT 'customers' AS table_name, CustomerId AS key_value, run_id FROM customers WHERE CustomerId IS NOT NULL AND run_id IN (SELECT run_id FROM ok)
  UNION ALL SELECT 'products', ProductId, run_id FROM products WHERE ProductId IS NOT NULL AND run_id IN (SELECT run_id FROM ok)
  UNION ALL SELECT 'order_headers', OrderId, run_id FROM order_headers WHERE OrderId IS NOT NULL AND run_id IN (SELECT run_id FROM ok)
  UNION ALL SELECT 'order_lines', SaleId, run_id FROM order_lines WHERE SaleId IS NOT NULL AND run_id IN (SELECT run_id FROM ok)),
c AS (SELECT table_name, key_value, run_id, count(*) AS n FROM k GROUP BY ALL)
SELECT table_name, key_value, max(run_id) AS last_run_id, arg_max(n, run_id) AS rows_last
FROM c GROUP BY 1, 2 HAVING max(run_id) <> (SELECT run_id FROM latest)
