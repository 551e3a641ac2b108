-- Rows, keys, NULL keys and repeats per run and landed table, against the run log.
WITH x AS (
  SELECT 'customers' AS table_name, run_id, count(*) AS rows, count(DISTINCT CustomerId) AS distinct_keys,
         count(*) FILTER (WHERE CustomerId IS NULL) AS null_keys,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customers c2 WHERE c2.run_id = c.run_id)) AS repeated_rows
  FROM customers c GROUP BY run_id
  UNION ALL
  SELECT 'products', run_id, count(*), count(DISTINCT ProductId), count(*) FILTER (WHERE ProductId IS NULL),
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM products c2 WHERE c2.run_id = c.run_id))
  FROM products c GROUP BY run_id
  UNION ALL
  SELECT 'order_headers', run_id, count(*), count(DISTINCT OrderId), count(*) FILTER (WHERE OrderId IS NULL),
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_headers c2 WHERE c2.run_id = c.run_id))
  FROM order_headers c GROUP BY run_id
  UNION ALL
  SELECT 'order_lines', run_id, count(*), count(DISTINCT SaleId), count(*) FILTER (WHERE SaleId IS NULL),
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines c2 WHERE c2.run_id = c.run_id))
  FROM order_lines c GROUP BY run_id),
l AS (SELECT run_id, unnest(tables_landed) AS table_name FROM load_runs),
k AS (SELECT run_id, table_name FROM x UNION SELECT run_id, table_name FROM l)
SELECT k.run_id, k.table_name, r.status, coalesce(x.rows, 0) AS rows, coalesce(x.distinct_keys, 0) AS distinct_keys,
       coalesce(x.null_keys, 0) AS null_keys, CAST(coalesce(x.repeated_rows, 0) AS BIGINT) AS repeated_rows,
       EXISTS (SELECT 1 FROM l WHERE l.run_id = k.run_id AND l.table_name = k.table_name) AS listed
FROM k LEFT JOIN x ON x.run_id = k.run_id AND x.table_name = k.table_name
       LEFT JOIN load_runs r ON r.run_id = k.run_id
