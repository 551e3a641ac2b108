-- Product replay: succeeded runs in order as keyed Type 1 upserts.
WITH sr AS (
  SELECT run_id, row_number() OVER (ORDER BY run_id) AS k,
         strftime((started_at AT TIME ZONE 'UTC') + INTERVAL 330 MINUTE, '%Y-%m-%d %H:%M:%S') AS t
  FROM load_runs WHERE status = 'succeeded'),
raw AS (SELECT DISTINCT x.ProductId, x.Name, x.ManufacturedCountry, x.WeightGrams, x.UnitPrice, sr.k FROM products x JOIN sr USING (run_id)),
okraw AS (SELECT * FROM raw WHERE ProductId IS NULL OR (k, ProductId) IN (
         SELECT (k, ProductId) FROM raw WHERE ProductId IS NOT NULL GROUP BY k, ProductId HAVING count(*) = 1)),
ok AS (SELECT * FROM okraw),
s1 AS (SELECT * EXCLUDE (k) FROM ok WHERE k = 1),
s2 AS (SELECT * EXCLUDE (k) FROM ok WHERE k = 2),
s3 AS (SELECT * EXCLUDE (k) FROM ok WHERE k = 3),
t1 AS (SELECT *, CAST((SELECT t FROM sr WHERE k = 1) AS TIMESTAMP) AS InsertedDatetime,
              CAST(NULL AS VARCHAR) AS UpdatedDatetime FROM s1),
m2 AS (SELECT t.*, s.ProductId IS NOT NULL AND coalesce(t.Name <> s.Name OR t.ManufacturedCountry <> s.ManufacturedCountry OR t.WeightGrams <> s.WeightGrams OR t.UnitPrice <> s.UnitPrice, false) AS chg, s.Name AS s_Name, s.ManufacturedCountry AS s_ManufacturedCountry, s.WeightGrams AS s_WeightGrams, s.UnitPrice AS s_UnitPrice
       FROM t1 t LEFT JOIN s2 s ON t.ProductId = s.ProductId),
t2 AS (SELECT ProductId, CASE WHEN chg THEN s_Name ELSE Name END AS Name, CASE WHEN chg THEN s_ManufacturedCountry ELSE ManufacturedCountry END AS ManufacturedCountry, CASE WHEN chg THEN s_WeightGrams ELSE WeightGrams END AS WeightGrams, CASE WHEN chg THEN s_UnitPrice ELSE UnitPrice END AS UnitPrice, InsertedDatetime,
              CASE WHEN chg THEN (SELECT t FROM sr WHERE k = 2) ELSE UpdatedDatetime END AS UpdatedDatetime
       FROM m2
       UNION ALL
       SELECT s.*, CAST((SELECT t FROM sr WHERE k = 2) AS TIMESTAMP), CAST(NULL AS VARCHAR) FROM s2 s
       WHERE s.ProductId IS NULL OR s.ProductId NOT IN (SELECT ProductId FROM t1 WHERE ProductId IS NOT NULL)),
m3 AS (SELECT t.*, s.ProductId IS NOT NULL AND coalesce(t.Name <> s.Name OR t.ManufacturedCountry <> s.ManufacturedCountry OR t.WeightGrams <> s.WeightGrams OR t.UnitPrice <> s.UnitPrice, false) AS chg, s.Name AS s_Name, s.ManufacturedCountry AS s_ManufacturedCountry, s.WeightGrams AS s_WeightGrams, s.UnitPrice AS s_UnitPrice
       FROM t2 t LEFT JOIN s3 s ON t.ProductId = s.ProductId),
t3 AS (SELECT ProductId, CASE WHEN chg THEN s_Name ELSE Name END AS Name, CASE WHEN chg THEN s_ManufacturedCountry ELSE ManufacturedCountry END AS ManufacturedCountry, CASE WHEN chg THEN s_WeightGrams ELSE WeightGrams END AS WeightGrams, CASE WHEN chg THEN s_UnitPrice ELSE UnitPrice END AS UnitPrice, InsertedDatetime,
              CASE WHEN chg THEN (SELECT t FROM sr WHERE k = 3) ELSE UpdatedDatetime END AS UpdatedDatetime
       FROM m3
       UNION ALL
       SELECT s.*, CAST((SELECT t FROM sr WHERE k = 3) AS TIMESTAMP), CAST(NULL AS VARCHAR) FROM s3 s
       WHERE s.ProductId IS NULL OR s.ProductId NOT IN (SELECT ProductId FROM t2 WHERE ProductId IS NOT NULL))
SELECT * FROM t3
