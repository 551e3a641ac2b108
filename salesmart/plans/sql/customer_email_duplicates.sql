-- Emails, ignoring case and surrounding spaces, that two or more distinct customers use.
WITH latest AS (SELECT max(run_id) AS run_id FROM load_runs WHERE status = 'succeeded'),
e AS (SELECT DISTINCT lower(regexp_replace(Email, '^\s+|\s+$', '', 'g')) AS email_key, CustomerId FROM customers
      WHERE run_id = (SELECT run_id FROM latest) AND CustomerId IS NOT NULL AND Email IS NOT NULL)
SELECT email_key, list_sort(list(CustomerId)) AS customer_ids, count(*) AS customers
FROM e GROUP BY 1 HAVING count(*) >= 2
