-- needs: silver
-- The eight published tables: columns, rows and keys.
SELECT 'silver' AS layer, 'customers' AS table_name,
       ['CustomerId bigint', 'Active boolean', 'Name string', 'Address string', 'City string', 'Country string', 'Email string', 'InsertedDatetime timestamp', 'UpdatedDatetime string'] AS column_list,
       count(*) AS rows, count(DISTINCT CustomerId) AS distinct_keys, count(*) - count(CustomerId) AS null_keys FROM silver_customers
UNION ALL
SELECT 'silver' AS layer, 'products' AS table_name,
       ['ProductId bigint', 'Name string', 'ManufacturedCountry string', 'WeightGrams bigint', 'UnitPrice bigint', 'InsertedDatetime timestamp', 'UpdatedDatetime string'] AS column_list,
       count(*) AS rows, count(DISTINCT ProductId) AS distinct_keys, count(*) - count(ProductId) AS null_keys FROM silver_products
UNION ALL
SELECT 'silver' AS layer, 'orders' AS table_name,
       ['OrderId bigint', 'CustomerId bigint', 'OrderDate date', 'InsertedDatetime timestamp', 'UpdatedDatetime string'] AS column_list,
       count(*) AS rows, count(DISTINCT OrderId) AS distinct_keys, count(*) - count(OrderId) AS null_keys FROM silver_orders
UNION ALL
SELECT 'silver' AS layer, 'sales' AS table_name,
       ['SaleId bigint', 'OrderId bigint', 'ProductId bigint', 'Quantity bigint', 'InsertedDatetime timestamp', 'UpdatedDatetime string'] AS column_list,
       count(*) AS rows, count(DISTINCT SaleId) AS distinct_keys, count(*) - count(SaleId) AS null_keys FROM silver_sales
UNION ALL
SELECT 'bronze', 'customers',
       ['CustomerId bigint', 'Active boolean', 'Name string', 'Address string', 'City string', 'Country string', 'Email string'],
       count(*), count(DISTINCT CustomerId), count(*) - count(CustomerId) FROM (
-- Typed bronze records of the 'customers/' landing folder, fields bound by position.
WITH r AS (
  SELECT file, line_no, regexp_extract_all(',' || line, ',("(?:[^"\\]+|\\.)*(?:"|$)[^,]*|[^,]*)', 1) AS raw
  FROM landing_lines WHERE starts_with(file, 'customers/') AND line_no > 1),
v AS (
  SELECT file, line_no, len(raw) AS n, list_transform(raw, lambda f:
    CASE WHEN starts_with(f, '"') THEN regexp_replace(regexp_extract(f, '^"((?:[^"\\]+|\\.)*)', 1), '\\(.)', '\1', 'g')
         WHEN f <> '' THEN f END) AS v
  FROM r)
SELECT file, line_no,
       CASE WHEN regexp_matches(v[1], '^[+-]?[0-9]+$') THEN TRY_CAST(v[1] AS BIGINT) END AS CustomerId,
       CASE lower(v[2]) WHEN 'true' THEN true WHEN 'false' THEN false END AS Active,
       v[3] AS Name,
       v[4] AS Address,
       v[5] AS City,
       v[6] AS Country,
       v[7] AS Email
FROM v)
UNION ALL
SELECT 'bronze', 'products',
       ['ProductId bigint', 'Name string', 'ManufacturedCountry string', 'WeightGrams bigint', 'UnitPrice bigint'],
       count(*), count(DISTINCT ProductId), count(*) - count(ProductId) FROM (
-- Typed bronze records of the 'products/' landing folder, fields bound by position.
WITH r AS (
  SELECT file, line_no, regexp_extract_all(',' || line, ',("(?:[^"\\]+|\\.)*(?:"|$)[^,]*|[^,]*)', 1) AS raw
  FROM landing_lines WHERE starts_with(file, 'products/') AND line_no > 1),
v AS (
  SELECT file, line_no, len(raw) AS n, list_transform(raw, lambda f:
    CASE WHEN starts_with(f, '"') THEN regexp_replace(regexp_extract(f, '^"((?:[^"\\]+|\\.)*)', 1), '\\(.)', '\1', 'g')
         WHEN f <> '' THEN f END) AS v
  FROM r)
SELECT file, line_no,
       CASE WHEN regexp_matches(v[1], '^[+-]?[0-9]+$') THEN TRY_CAST(v[1] AS BIGINT) END AS ProductId,
       v[2] AS Name,
       v[3] AS ManufacturedCountry,
       CASE WHEN regexp_matches(v[4], '^[+-]?[0-9]+$') THEN TRY_CAST(v[4] AS BIGINT) END AS WeightGrams,
       CASE WHEN regexp_matches(v[5], '^[+-]?[0-9]+$') THEN TRY_CAST(v[5] AS BIGINT) END AS UnitPrice
FROM v)
UNION ALL
SELECT 'bronze', 'orders',
       ['OrderId bigint', 'CustomerId bigint', 'OrderDate string'],
       count(*), count(DISTINCT OrderId), count(*) - count(OrderId) FROM (
-- Typed bronze records of the 'orders/' landing folder, fields bound by position.
WITH r AS (
  SELECT file, line_no, regexp_extract_all(',' || line, ',("(?:[^"\\]+|\\.)*(?:"|$)[^,]*|[^,]*)', 1) AS raw
  FROM landing_lines WHERE starts_with(file, 'orders/') AND line_no > 1),
v AS (
  SELECT file, line_no, len(raw) AS n, list_transform(raw, lambda f:
    CASE WHEN starts_with(f, '"') THEN regexp_replace(regexp_extract(f, '^"((?:[^"\\]+|\\.)*)', 1), '\\(.)', '\1', 'g')
         WHEN f <> '' THEN f END) AS v
  FROM r)
SELECT file, line_no,
       CASE WHEN regexp_matches(v[1], '^[+-]?[0-9]+$') THEN TRY_CAST(v[1] AS BIGINT) END AS OrderId,
       CASE WHEN regexp_matches(v[2], '^[+-]?[0-9]+$') THEN TRY_CAST(v[2] AS BIGINT) END AS CustomerId,
       v[3] AS OrderDate
FROM v)
UNION ALL
SELECT 'bronze', 'sales',
       ['SaleId bigint', 'OrderId bigint', 'ProductId bigint', 'Quantity bigint'],
       count(*), count(DISTINCT SaleId), count(*) - count(SaleId) FROM (
-- Typed bronze records of the 'sales/' landing folder, fields bound by position.
WITH r AS (
  SELECT file, line_no, regexp_extract_all(',' || line, ',("(?:[^"\\]+|\\.)*(?:"|$)[^,]*|[^,]*)', 1) AS raw
  FROM landing_lines WHERE starts_with(file, 'sales/') AND line_no > 1),
v AS (
  SELECT file, line_no, len(raw) AS n, list_transform(raw, lambda f:
    CASE WHEN starts_with(f, '"') THEN regexp_replace(regexp_extract(f, '^"((?:[^"\\]+|\\.)*)', 1), '\\(.)', '\1', 'g')
         WHEN f <> '' THEN f END) AS v
  FROM r)
SELECT file, line_no,
       CASE WHEN regexp_matches(v[1], '^[+-]?[0-9]+$') THEN TRY_CAST(v[1] AS BIGINT) END AS SaleId,
       CASE WHEN regexp_matches(v[2], '^[+-]?[0-9]+$') THEN TRY_CAST(v[2] AS BIGINT) END AS OrderId,
       CASE WHEN regexp_matches(v[3], '^[+-]?[0-9]+$') THEN TRY_CAST(v[3] AS BIGINT) END AS ProductId,
       CASE WHEN regexp_matches(v[4], '^[+-]?[0-9]+$') THEN TRY_CAST(v[4] AS BIGINT) END AS Quantity
FROM v)
