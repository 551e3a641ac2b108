-- Per customer reference that no customer row holds: latest orders and sale lines using it.
WITH latest AS (SELECT max(run_id) AS run_id FROM load_runs WHERE status = 'succeeded'),
o AS (SELECT * FROM order_headers WHERE run_id = (SELECT run_id FROM latest)),
u AS (SELECT DISTINCT CustomerId, OrderId FROM o WHERE CustomerId IS NULL OR CustomerId NOT IN (
        SELECT CustomerId FROM customers WHERE run_id = (SELECT run_id FROM latest) AND CustomerId IS NOT NULL)),
ln AS (SELECT DISTINCT u.CustomerId, l.SaleId FROM u JOIN order_lines l
         ON l.OrderId = u.OrderId AND l.run_id = (SELECT run_id FROM latest) WHERE l.SaleId IS NOT NULL)
SELECT u.CustomerId, count(DISTINCT u.OrderId) AS orders,
       (SELECT count(*) FROM ln WHERE ln.CustomerId IS NOT DISTINCT FROM u.CustomerId) AS lines
FROM u GROUP BY u.CustomerId
