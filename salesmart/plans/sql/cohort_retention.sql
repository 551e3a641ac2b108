-- needs: latest_copy
-- Monthly first-order cohorts and their activity in later months.
WITH act AS (
  SELECT DISTINCT o.CustomerId, date_trunc('month', o.OrderDate)::DATE AS m
  FROM o4 o JOIN c4 c ON o.CustomerId = c.CustomerId
  WHERE o.OrderDate IS NOT NULL),
coh AS (SELECT CustomerId, min(m) AS cohort_month FROM act GROUP BY 1),
sz AS (SELECT cohort_month, count(*) AS cohort_size FROM coh GROUP BY 1)
SELECT coh.cohort_month, CAST(date_diff('month', coh.cohort_month, act.m) AS INTEGER) AS months_since,
       count(*) AS active_customers, sz.cohort_size,
       CAST(count(*) AS DOUBLE) / CAST(sz.cohort_size AS DOUBLE) AS retention
FROM act JOIN coh USING (CustomerId) JOIN sz ON sz.cohort_month = coh.cohort_month
GROUP BY coh.cohort_month, months_since, sz.cohort_size
