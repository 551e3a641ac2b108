-- Per succeeded run: sale lines first landed after their order first landed.
WITH ok AS (SELECT run_id FROM load_runs WHERE status = 'succeeded'),
lr AS (SELECT SaleId, run_id, min(OrderId) AS OrderId FROM order_lines
       WHERE SaleId IS NOT NULL AND run_id IN (SELECT run_id FROM ok) GROUP BY 1, 2),
l AS (SELECT SaleId, min(run_id) AS run_id, arg_min_null(OrderId, run_id) AS OrderId FROM lr GROUP BY 1),
o AS (SELECT OrderId, min(run_id) AS order_run FROM order_headers
      WHERE OrderId IS NOT NULL AND run_id IN (SELECT run_id FROM ok) GROUP BY 1)
SELECT l.run_id, count(*) AS late_lines, count(DISTINCT l.OrderId) AS orders_affected
FROM l JOIN o ON l.OrderId = o.OrderId WHERE o.order_run < l.run_id GROUP BY 1
