-- Customer replay: succeeded runs in order as keyed Type 1 upserts, three-valued change test.
WITH sr AS (
  SELECT run_id, row_number() OVER (ORDER BY run_id) AS k,
         strftime((started_at AT TIME ZONE 'UTC') + INTERVAL 330 MINUTE, '%Y-%m-%d %H:%M:%S') AS t
  FROM load_runs WHERE status = 'succeeded'),
raw AS (SELECT DISTINCT x.CustomerId, x.Active, x.Name, x.Address, x.City, x.Country, x.Email, sr.k FROM customers x JOIN sr USING (run_id)),
okraw AS (SELECT * FROM raw WHERE CustomerId IS NULL OR (k, CustomerId) IN (
         SELECT (k, CustomerId) FROM raw WHERE CustomerId IS NOT NULL GROUP BY k, CustomerId HAVING count(*) = 1)),
ok AS (SELECT * FROM okraw),
s1 AS (SELECT * EXCLUDE (k) FROM ok WHERE k = 1),
s2 AS (SELECT * EXCLUDE (k) FROM ok WHERE k = 2),
s3 AS (SELECT * EXCLUDE (k) FROM ok WHERE k = 3),
t1 AS (SELECT *, CAST((SELECT t FROM sr WHERE k = 1) AS TIMESTAMP) AS InsertedDatetime,
              CAST(NULL AS VARCHAR) AS UpdatedDatetime FROM s1),
m2 AS (SELECT t.*, s.CustomerId IS NOT NULL AND coalesce(t.Active <> s.Active OR t.Name <> s.Name OR t.Address <> s.Address OR t.City <> s.City OR t.Country <> s.Country OR t.Email <> s.Email, false) AS chg, s.Active AS s_Active, s.Name AS s_Name, s.Address AS s_Address, s.City AS s_City, s.Country AS s_Country, s.Email AS s_Email
       FROM t1 t LEFT JOIN s2 s ON t.CustomerId = s.CustomerId),
t2 AS (SELECT CustomerId, CASE WHEN chg THEN s_Active ELSE Active END AS Active, CASE WHEN chg THEN s_Name ELSE Name END AS Name, CASE WHEN chg THEN s_Address ELSE Address END AS Address, CASE WHEN chg THEN s_City ELSE City END AS City, CASE WHEN chg THEN s_Country ELSE Country END AS Country, CASE WHEN chg THEN s_Email ELSE Email END AS Email, InsertedDatetime,
              CASE WHEN chg THEN (SELECT t FROM sr WHERE k = 2) ELSE UpdatedDatetime END AS UpdatedDatetime
       FROM m2
       UNION ALL
       SELECT s.*, CAST((SELECT t FROM sr WHERE k = 2) AS TIMESTAMP), CAST(NULL AS VARCHAR) FROM s2 s
       WHERE s.CustomerId IS NULL OR s.CustomerId NOT IN (SELECT CustomerId FROM t1 WHERE CustomerId IS NOT NULL)),
m3 AS (SELECT t.*, s.CustomerId IS NOT NULL AND coalesce(t.Active <> s.Active OR t.Name <> s.Name OR t.Address <> s.Address OR t.City <> s.City OR t.Country <> s.Country OR t.Email <> s.Email, false) AS chg, s.Active AS s_Active, s.Name AS s_Name, s.Address AS s_Address, s.City AS s_City, s.Country AS s_Country, s.Email AS s_Email
       FROM t2 t LEFT JOIN s3 s ON t.CustomerId = s.CustomerId),
t3 AS (SELECT CustomerId, CASE WHEN chg THEN s_Active ELSE Active END AS Active, CASE WHEN chg THEN s_Name ELSE Name END AS Name, CASE WHEN chg THEN s_Address ELSE Address END AS Address, CASE WHEN chg THEN s_City ELSE City END AS City, CASE WHEN chg THEN s_Country ELSE Country END AS Country, CASE WHEN chg THEN s_Email ELSE Email END AS Email, InsertedDatetime,
              CASE WHEN chg THEN (SELECT t FROM sr WHERE k = 3) ELSE UpdatedDatetime END AS UpdatedDatetime
       FROM m3
       UNION ALL
       SELECT s.*, CAST((SELECT t FROM sr WHERE k = 3) AS TIMESTAMP), CAST(NULL AS VARCHAR) FROM s3 s
       WHERE s.CustomerId IS NULL OR s.CustomerId NOT IN (SELECT CustomerId FROM t2 WHERE CustomerId IS NOT NULL))
SELECT * FROM t3
