-- Most frequent values of the main reference columns (rank 10 or better, ties kept).
WITH latest AS (SELECT max(run_id) AS run_id FROM load_runs WHERE status = 'succeeded'),
a AS (SELECT 'order_lines.ProductId' AS column_name, ProductId AS value, count(*) AS rows,
             CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM order_lines WHERE run_id = (SELECT run_id FROM latest)) AS share
      FROM order_lines WHERE run_id = (SELECT run_id FROM latest) AND ProductId IS NOT NULL GROUP BY 2
      UNION ALL
      SELECT 'order_headers.CustomerId', CustomerId, count(*),
             CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM order_headers WHERE run_id = (SELECT run_id FROM latest))
      FROM order_headers WHERE run_id = (SELECT run_id FROM latest) AND CustomerId IS NOT NULL GROUP BY 2)
SELECT * FROM (SELECT *, CAST(rank() OVER (PARTITION BY column_name ORDER BY rows DESC) AS INTEGER) AS rank FROM a)
WHERE rank <= 10
