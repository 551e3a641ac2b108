-- Sale lines after incremental loads: the orders that a run reads from the watermark on decide which lines it reads.
WITH sr AS (
  SELECT run_id, row_number() OVER (ORDER BY run_id) AS k,
         strftime((started_at AT TIME ZONE 'UTC') + INTERVAL 330 MINUTE, '%Y-%m-%d %H:%M:%S') AS t
  FROM load_runs WHERE status = 'succeeded'),
o AS (SELECT DISTINCT OrderId, CustomerId, sr.k, CASE WHEN regexp_matches(trim(OrderDate), '(?s)^(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[ T].*)?$')
              THEN TRY_CAST(
                regexp_extract(trim(OrderDate), '(?s)^(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[ T].*)?$', 1) || '-' ||
                lpad(coalesce(nullif(regexp_extract(trim(OrderDate), '(?s)^(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[ T].*)?$', 2), ''), '1'), 2, '0') || '-' ||
                lpad(coalesce(nullif(regexp_extract(trim(OrderDate), '(?s)^(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[ T].*)?$', 3), ''), '1'), 2, '0')
                AS DATE) END AS OrderDate
      FROM order_headers JOIN sr USING (run_id)),
r1 AS (SELECT * FROM o WHERE k = 1),
w1 AS (SELECT max(OrderDate) AS mark FROM r1 WHERE OrderId IS NULL
       OR OrderId IN (SELECT OrderId FROM r1 GROUP BY OrderId HAVING count(*) = 1)),
r2 AS (SELECT * FROM o WHERE k = 2 AND ((SELECT mark FROM w1) IS NULL OR OrderDate >= (SELECT mark FROM w1))),
w2 AS (SELECT greatest((SELECT mark FROM w1), max(OrderDate)) AS mark FROM r2 WHERE OrderId IS NULL
       OR OrderId IN (SELECT OrderId FROM r2 GROUP BY OrderId HAVING count(*) = 1)),
r3 AS (SELECT * FROM o WHERE k = 3 AND ((SELECT mark FROM w2) IS NULL OR OrderDate >= (SELECT mark FROM w2))),
raw AS (SELECT DISTINCT x.SaleId, x.OrderId, x.ProductId, x.Quantity, sr.k FROM order_lines x JOIN sr USING (run_id)
        WHERE k = 1 OR k = 2 AND ((SELECT mark FROM w1) IS NULL OR x.OrderId IN (SELECT OrderId FROM r2))
              OR k = 3 AND ((SELECT mark FROM w2) IS NULL OR x.OrderId IN (SELECT OrderId FROM r3))),
okraw AS (SELECT * FROM raw WHERE SaleId IS NULL OR (k, SaleId) IN (
         SELECT (k, SaleId) FROM raw WHERE SaleId IS NOT NULL GROUP BY k, SaleId HAVING count(*) = 1)),
ok AS (SELECT * FROM okraw),
s1 AS (SELECT * EXCLUDE (k) FROM ok WHERE k = 1),
s2 AS (SELECT * EXCLUDE (k) FROM ok WHERE k = 2),
s3 AS (SELECT * EXCLUDE (k) FROM ok WHERE k = 3),
t1 AS (SELECT *, CAST((SELECT t FROM sr WHERE k = 1) AS TIMESTAMP) AS InsertedDatetime,
              CAST(NULL AS VARCHAR) AS UpdatedDatetime FROM s1),
m2 AS (SELECT t.*, s.SaleId IS NOT NULL AND coalesce(t.OrderId <> s.OrderId OR t.ProductId <> s.ProductId OR t.Quantity <> s.Quantity, false) AS chg, s.OrderId AS s_OrderId, s.ProductId AS s_ProductId, s.Quantity AS s_Quantity
       FROM t1 t LEFT JOIN s2 s ON t.SaleId = s.SaleId),
t2 AS (SELECT SaleId, CASE WHEN chg THEN s_OrderId ELSE OrderId END AS OrderId, CASE WHEN chg THEN s_ProductId ELSE ProductId END AS ProductId, CASE WHEN chg THEN s_Quantity ELSE Quantity END AS Quantity, InsertedDatetime,
              CASE WHEN chg THEN (SELECT t FROM sr WHERE k = 2) ELSE UpdatedDatetime END AS UpdatedDatetime
       FROM m2
       UNION ALL
       SELECT s.*, CAST((SELECT t FROM sr WHERE k = 2) AS TIMESTAMP), CAST(NULL AS VARCHAR) FROM s2 s
       WHERE s.SaleId IS NULL OR s.SaleId NOT IN (SELECT SaleId FROM t1 WHERE SaleId IS NOT NULL)),
m3 AS (SELECT t.*, s.SaleId IS NOT NULL AND coalesce(t.OrderId <> s.OrderId OR t.ProductId <> s.ProductId OR t.Quantity <> s.Quantity, false) AS chg, s.OrderId AS s_OrderId, s.ProductId AS s_ProductId, s.Quantity AS s_Quantity
       FROM t2 t LEFT JOIN s3 s ON t.SaleId = s.SaleId),
t3 AS (SELECT SaleId, CASE WHEN chg THEN s_OrderId ELSE OrderId END AS OrderId, CASE WHEN chg THEN s_ProductId ELSE ProductId END AS ProductId, CASE WHEN chg THEN s_Quantity ELSE Quantity END AS Quantity, InsertedDatetime,
              CASE WHEN chg THEN (SELECT t FROM sr WHERE k = 3) ELSE UpdatedDatetime END AS UpdatedDatetime
       FROM m3
       UNION ALL
       SELECT s.*, CAST((SELECT t FROM sr WHERE k = 3) AS TIMESTAMP), CAST(NULL AS VARCHAR) FROM s3 s
       WHERE s.SaleId IS NULL OR s.SaleId NOT IN (SELECT SaleId FROM t2 WHERE SaleId IS NOT NULL))
SELECT * FROM t3
