-- On-time first landings of orders per order day, with a 30-day watermark carried between runs.
WITH sr AS (SELECT run_id FROM load_runs WHERE status = 'succeeded'),
o AS (SELECT OrderId, run_id,
        CASE WHEN regexp_matches(trim(OrderDate), '(?s)^(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[ T].*)?$')
              THEN TRY_CAST(
                regexp_extract(trim(OrderDate), '(?s)^(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[ T].*)?$', 1) || '-' ||
                lpad(coalesce(nullif(regexp_extract(trim(OrderDate), '(?s)^(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[ T].*)?$', 2), ''), '1'), 2, '0') || '-' ||
                lpad(coalesce(nullif(regexp_extract(trim(OrderDate), '(?s)^(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[ T].*)?$', 3), ''), '1'), 2, '0')
                AS DATE) END AS d
      FROM order_headers WHERE OrderId IS NOT NULL AND run_id IN (SELECT run_id FROM sr)),
f AS (SELECT OrderId, min(run_id) AS run_id FROM o GROUP BY 1),
ev AS (SELECT f.OrderId, f.run_id, min(o.d) AS t FROM f JOIN o ON o.OrderId = f.OrderId AND o.run_id = f.run_id GROUP BY 1, 2),
mx AS (SELECT run_id, max(t) AS m FROM ev GROUP BY 1),
wm AS (SELECT sr.run_id, CAST((SELECT max(m) FROM mx WHERE mx.run_id < sr.run_id) - INTERVAL 30 DAY AS DATE) AS w FROM sr)
SELECT ev.t AS order_day, count(*) AS orders
FROM ev JOIN wm ON wm.run_id = ev.run_id
WHERE ev.t IS NOT NULL AND (wm.w IS NULL OR ev.t >= wm.w)
GROUP BY 1
