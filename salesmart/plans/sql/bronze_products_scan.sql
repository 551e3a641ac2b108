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
FROM v
