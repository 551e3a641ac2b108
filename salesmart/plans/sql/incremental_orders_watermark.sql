-- Orders after two runs, then the latest run applied from the order-date watermark.
WITH sr AS (
  SELECT run_id, row_number() OVER (ORDER BY run_id) AS k,
         strftime((started_at AT TIME ZONE 'UTC') + INTERVAL 330 MINUTE, '%Y-%m-%d %H:%M:%S') AS t
  FROM load_runs WHERE status = 'succeeded'),
raw AS (SELECT DISTINCT x.OrderId, x.CustomerId, x.OrderDate, sr.k FROM order_headers x JOIN sr USING (run_id)),
okraw AS (SELECT * FROM raw WHERE OrderId IS NULL OR (k, OrderId) IN (
         SELECT (k, OrderId) FROM raw WHERE OrderId IS NOT NULL GROUP BY k, OrderId HAVING count(*) = 1)),
ok AS (SELECT OrderId, CustomerId, CASE WHEN regexp_matches(trim(OrderDate), '(?s)^(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[ T].*)?$')
              THEN TRY_CAST(
                regexp_extract(trim(OrderDate), '(?s)^(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[ T].*)?$', 1) || '-' ||
                lpad(coalesce(nullif(regexp_extract(trim(OrderDate), '(?s)^(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[ T].*)?$', 2), ''), '1'), 2, '0') || '-' ||
                lpad(coalesce(nullif(regexp_extract(trim(OrderDate), '(?s)^(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[ T].*)?$', 3), ''), '1'), 2, '0')
                AS DATE) END AS OrderDate, k FROM okraw),
s1 AS (SELECT * EXCLUDE (k) FROM ok WHERE k = 1),
s2 AS (SELECT * EXCLUDE (k) FROM ok WHERE k = 2),
t1 AS (SELECT *, CAST((SELECT t FROM sr WHERE k = 1) AS TIMESTAMP) AS InsertedDatetime,
              CAST(NULL AS VARCHAR) AS UpdatedDatetime FROM s1),
m2 AS (SELECT t.*, s.OrderId IS NOT NULL AND coalesce(t.CustomerId <> s.CustomerId OR t.OrderDate <> s.OrderDate, false) AS chg, s.CustomerId AS s_CustomerId, s.OrderDate AS s_OrderDate
       FROM t1 t LEFT JOIN s2 s ON t.OrderId = s.OrderId),
t2 AS (SELECT OrderId, CASE WHEN chg THEN s_CustomerId ELSE CustomerId END AS CustomerId, CASE WHEN chg THEN s_OrderDate ELSE OrderDate END AS OrderDate, InsertedDatetime,
              CASE WHEN chg THEN (SELECT t FROM sr WHERE k = 2) ELSE UpdatedDatetime END AS UpdatedDatetime
       FROM m2
       UNION ALL
       SELECT s.*, CAST((SELECT t FROM sr WHERE k = 2) AS TIMESTAMP), CAST(NULL AS VARCHAR) FROM s2 s
       WHERE s.OrderId IS NULL OR s.OrderId NOT IN (SELECT OrderId FROM t1 WHERE OrderId IS NOT NULL)),
mark AS (SELECT max(OrderDate) AS w FROM t2),
lraw AS (SELECT DISTINCT x.OrderId, x.CustomerId, x.OrderDate FROM order_headers x
         WHERE x.run_id = (SELECT max(run_id) FROM sr)),
lpar AS (SELECT OrderId, CustomerId, OrderDate AS txt, CASE WHEN regexp_matches(trim(OrderDate), '(?s)^(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[ T].*)?$')
              THEN TRY_CAST(
                regexp_extract(trim(OrderDate), '(?s)^(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[ T].*)?$', 1) || '-' ||
                lpad(coalesce(nullif(regexp_extract(trim(OrderDate), '(?s)^(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[ T].*)?$', 2), ''), '1'), 2, '0') || '-' ||
                lpad(coalesce(nullif(regexp_extract(trim(OrderDate), '(?s)^(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[ T].*)?$', 3), ''), '1'), 2, '0')
                AS DATE) END AS d FROM lraw),
lin AS (SELECT OrderId, CustomerId, txt, d FROM lpar WHERE d >= (SELECT w FROM mark)),
s3 AS (SELECT OrderId, CustomerId, d AS OrderDate FROM lin WHERE OrderId IS NULL OR OrderId IN (
         SELECT OrderId FROM lin WHERE OrderId IS NOT NULL GROUP BY OrderId HAVING count(*) = 1)),
m3 AS (SELECT t.*, s.OrderId IS NOT NULL AND coalesce(t.CustomerId <> s.CustomerId OR t.OrderDate <> s.OrderDate, false) AS chg,
              s.CustomerId AS s_CustomerId, s.OrderDate AS s_OrderDate
       FROM t2 t LEFT JOIN s3 s ON t.OrderId = s.OrderId)
SELECT OrderId, CASE WHEN chg THEN s_CustomerId ELSE CustomerId END AS CustomerId,
       CASE WHEN chg THEN s_OrderDate ELSE OrderDate END AS OrderDate, InsertedDatetime,
       CASE WHEN chg THEN (SELECT t FROM sr WHERE k = 3) ELSE UpdatedDatetime END AS UpdatedDatetime
FROM m3
UNION ALL
SELECT s.*, CAST((SELECT t FROM sr WHERE k = 3) AS TIMESTAMP), CAST(NULL AS VARCHAR) FROM s3 s
WHERE s.OrderId IS NULL OR s.OrderId NOT IN (SELECT OrderId FROM t2 WHERE OrderId IS NOT NULL)
