-- Latest landed orders: one row per distinct row with copies and the first rejection reason.
WITH latest AS (SELECT max(run_id) AS run_id FROM load_runs WHERE status = 'succeeded'),
o AS (SELECT OrderId, CustomerId, OrderDate, count(*) AS copies FROM order_headers
      WHERE run_id = (SELECT run_id FROM latest) GROUP BY ALL),
dup AS (SELECT OrderId FROM o WHERE OrderId IS NOT NULL GROUP BY OrderId HAVING count(*) > 1),
cust AS (SELECT DISTINCT CustomerId FROM customers WHERE run_id = (SELECT run_id FROM latest) AND CustomerId IS NOT NULL),
p AS (SELECT *, CASE WHEN regexp_matches(trim(OrderDate), '(?s)^(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[ T].*)?$')
              THEN TRY_CAST(
                regexp_extract(trim(OrderDate), '(?s)^(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[ T].*)?$', 1) || '-' ||
                lpad(coalesce(nullif(regexp_extract(trim(OrderDate), '(?s)^(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[ T].*)?$', 2), ''), '1'), 2, '0') || '-' ||
                lpad(coalesce(nullif(regexp_extract(trim(OrderDate), '(?s)^(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[ T].*)?$', 3), ''), '1'), 2, '0')
                AS DATE) END AS d FROM o)
SELECT OrderId, CustomerId, OrderDate, copies,
       CASE WHEN OrderId IS NULL THEN 'null_key'
            WHEN OrderId IN (SELECT OrderId FROM dup) THEN 'duplicate_key'
            WHEN d IS NULL THEN 'bad_date'
            WHEN CustomerId IS NULL OR CustomerId NOT IN (SELECT CustomerId FROM cust) THEN 'unknown_customer'
       END AS reason
FROM p
