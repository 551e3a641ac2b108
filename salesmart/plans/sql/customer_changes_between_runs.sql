-- Columns that changed between runs 2 and 4 per customer present once in both.
WITH a AS (SELECT DISTINCT * EXCLUDE (run_id) FROM customers WHERE run_id = 2 AND CustomerId IS NOT NULL),
a1 AS (SELECT * FROM a WHERE CustomerId IN (SELECT CustomerId FROM a GROUP BY 1 HAVING count(*) = 1)),
b AS (SELECT DISTINCT * EXCLUDE (run_id) FROM customers WHERE run_id = 4 AND CustomerId IS NOT NULL),
b1 AS (SELECT * FROM b WHERE CustomerId IN (SELECT CustomerId FROM b GROUP BY 1 HAVING count(*) = 1)),
d AS (SELECT a1.CustomerId, list_filter([
        CASE WHEN a1.Active IS DISTINCT FROM b1.Active THEN 'Active' END,
        CASE WHEN a1.Name IS DISTINCT FROM b1.Name THEN 'Name' END,
        CASE WHEN a1.Address IS DISTINCT FROM b1.Address THEN 'Address' END,
        CASE WHEN a1.City IS DISTINCT FROM b1.City THEN 'City' END,
        CASE WHEN a1.Country IS DISTINCT FROM b1.Country THEN 'Country' END,
        CASE WHEN a1.Email IS DISTINCT FROM b1.Email THEN 'Email' END], lambda x: x IS NOT NULL) AS changed_columns
      FROM a1 JOIN b1 ON a1.CustomerId = b1.CustomerId)
SELECT * FROM d WHERE len(changed_columns) > 0
