-- Orders first landed by a run later than a run that started after their order date.
WITH ok AS (SELECT run_id, CAST(started_at AT TIME ZONE 'UTC' AS DATE) AS day FROM load_runs WHERE status = 'succeeded'),
o AS (SELECT OrderId, run_id,
        CASE WHEN regexp_matches(trim(OrderDate), '(?s)^(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[ T].*)?$')
              THEN TRY_CAST(
                regexp_extract(trim(OrderDate), '(?s)^(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[ T].*)?$', 1) || '-' ||
                lpad(coalesce(nullif(regexp_extract(trim(OrderDate), '(?s)^(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[ T].*)?$', 2), ''), '1'), 2, '0') || '-' ||
                lpad(coalesce(nullif(regexp_extract(trim(OrderDate), '(?s)^(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[ T].*)?$', 3), ''), '1'), 2, '0')
                AS DATE) END AS d
      FROM order_headers WHERE OrderId IS NOT NULL AND run_id IN (SELECT run_id FROM ok)),
f AS (SELECT OrderId, min(run_id) AS first_run_id FROM o GROUP BY 1),
fd AS (SELECT f.OrderId, f.first_run_id, min(o.d) AS OrderDate FROM f JOIN o ON o.OrderId = f.OrderId AND o.run_id = f.first_run_id GROUP BY 1, 2),
late AS (SELECT fd.*, (SELECT min(day) FROM ok WHERE ok.run_id < fd.first_run_id AND ok.day > fd.OrderDate) AS day FROM fd)
SELECT OrderId, OrderDate, first_run_id, CAST(date_diff('day', OrderDate, day) AS INTEGER) AS days_late
FROM late WHERE day IS NOT NULL
