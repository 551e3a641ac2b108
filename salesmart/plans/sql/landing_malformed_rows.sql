-- Landed records that break their folder's declared schema, with the first reason.
WITH r_customers AS (
  SELECT file, line_no, regexp_extract_all(',' || line, ',("(?:[^"\\]+|\\.)*(?:"|$)[^,]*|[^,]*)', 1) AS raw
  FROM landing_lines WHERE starts_with(file, 'customers/') AND line_no > 1),
v_customers AS (
  SELECT file, line_no, len(raw) AS n, list_transform(raw, lambda f:
    CASE WHEN starts_with(f, '"') THEN regexp_replace(regexp_extract(f, '^"((?:[^"\\]+|\\.)*)', 1), '\\(.)', '\1', 'g')
         WHEN f <> '' THEN f END) AS v
  FROM r_customers),
r_products AS (
  SELECT file, line_no, regexp_extract_all(',' || line, ',("(?:[^"\\]+|\\.)*(?:"|$)[^,]*|[^,]*)', 1) AS raw
  FROM landing_lines WHERE starts_with(file, 'products/') AND line_no > 1),
v_products AS (
  SELECT file, line_no, len(raw) AS n, list_transform(raw, lambda f:
    CASE WHEN starts_with(f, '"') THEN regexp_replace(regexp_extract(f, '^"((?:[^"\\]+|\\.)*)', 1), '\\(.)', '\1', 'g')
         WHEN f <> '' THEN f END) AS v
  FROM r_products),
r_orders AS (
  SELECT file, line_no, regexp_extract_all(',' || line, ',("(?:[^"\\]+|\\.)*(?:"|$)[^,]*|[^,]*)', 1) AS raw
  FROM landing_lines WHERE starts_with(file, 'orders/') AND line_no > 1),
v_orders AS (
  SELECT file, line_no, len(raw) AS n, list_transform(raw, lambda f:
    CASE WHEN starts_with(f, '"') THEN regexp_replace(regexp_extract(f, '^"((?:[^"\\]+|\\.)*)', 1), '\\(.)', '\1', 'g')
         WHEN f <> '' THEN f END) AS v
  FROM r_orders),
r_sales AS (
  SELECT file, line_no, regexp_extract_all(',' || line, ',("(?:[^"\\]+|\\.)*(?:"|$)[^,]*|[^,]*)', 1) AS raw
  FROM landing_lines WHERE starts_with(file, 'sales/') AND line_no > 1),
v_sales AS (
  SELECT file, line_no, len(raw) AS n, list_transform(raw, lambda f:
    CASE WHEN starts_with(f, '"') THEN regexp_replace(regexp_extract(f, '^"((?:[^"\\]+|\\.)*)', 1), '\\(.)', '\1', 'g')
         WHEN f <> '' THEN f END) AS v
  FROM r_sales),
all_r AS (
SELECT file, line_no, CASE WHEN n < 7 THEN 'too_few_fields' WHEN n > 7 THEN 'too_many_fields'
         WHEN coalesce(v[1], '') = '' THEN 'no_key' WHEN (v[1] IS NOT NULL AND v[1] <> '' AND CASE WHEN regexp_matches(v[1], '^[+-]?[0-9]+$') THEN TRY_CAST(v[1] AS BIGINT) END IS NULL) OR (v[2] IS NOT NULL AND v[2] <> '' AND CASE lower(v[2]) WHEN 'true' THEN true WHEN 'false' THEN false END IS NULL) THEN 'bad_value' END AS reason FROM v_customers
UNION ALL
SELECT file, line_no, CASE WHEN n < 5 THEN 'too_few_fields' WHEN n > 5 THEN 'too_many_fields'
         WHEN coalesce(v[1], '') = '' THEN 'no_key' WHEN (v[1] IS NOT NULL AND v[1] <> '' AND CASE WHEN regexp_matches(v[1], '^[+-]?[0-9]+$') THEN TRY_CAST(v[1] AS BIGINT) END IS NULL) OR (v[4] IS NOT NULL AND v[4] <> '' AND CASE WHEN regexp_matches(v[4], '^[+-]?[0-9]+$') THEN TRY_CAST(v[4] AS BIGINT) END IS NULL) OR (v[5] IS NOT NULL AND v[5] <> '' AND CASE WHEN regexp_matches(v[5], '^[+-]?[0-9]+$') THEN TRY_CAST(v[5] AS BIGINT) END IS NULL) THEN 'bad_value' END AS reason FROM v_products
UNION ALL
SELECT file, line_no, CASE WHEN n < 3 THEN 'too_few_fields' WHEN n > 3 THEN 'too_many_fields'
         WHEN coalesce(v[1], '') = '' THEN 'no_key' WHEN (v[1] IS NOT NULL AND v[1] <> '' AND CASE WHEN regexp_matches(v[1], '^[+-]?[0-9]+$') THEN TRY_CAST(v[1] AS BIGINT) END IS NULL) OR (v[2] IS NOT NULL AND v[2] <> '' AND CASE WHEN regexp_matches(v[2], '^[+-]?[0-9]+$') THEN TRY_CAST(v[2] AS BIGINT) END IS NULL) THEN 'bad_value' END AS reason FROM v_orders
UNION ALL
SELECT file, line_no, CASE WHEN n < 4 THEN 'too_few_fields' WHEN n > 4 THEN 'too_many_fields'
         WHEN coalesce(v[1], '') = '' THEN 'no_key' WHEN (v[1] IS NOT NULL AND v[1] <> '' AND CASE WHEN regexp_matches(v[1], '^[+-]?[0-9]+$') THEN TRY_CAST(v[1] AS BIGINT) END IS NULL) OR (v[2] IS NOT NULL AND v[2] <> '' AND CASE WHEN regexp_matches(v[2], '^[+-]?[0-9]+$') THEN TRY_CAST(v[2] AS BIGINT) END IS NULL) OR (v[3] IS NOT NULL AND v[3] <> '' AND CASE WHEN regexp_matches(v[3], '^[+-]?[0-9]+$') THEN TRY_CAST(v[3] AS BIGINT) END IS NULL) OR (v[4] IS NOT NULL AND v[4] <> '' AND CASE WHEN regexp_matches(v[4], '^[+-]?[0-9]+$') THEN TRY_CAST(v[4] AS BIGINT) END IS NULL) THEN 'bad_value' END AS reason FROM v_sales)
SELECT * FROM all_r WHERE reason IS NOT NULL
