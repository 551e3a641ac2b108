latest AS (SELECT max(run_id) AS run_id FROM load_runs WHERE status = 'succeeded'),
runs AS (
  SELECT run_id, status, (started_at AT TIME ZONE 'UTC') + INTERVAL 330 MINUTE AS stamp
  FROM load_runs),
l_all AS (SELECT DISTINCT SaleId, OrderId, ProductId, Quantity FROM order_lines
          WHERE run_id = (SELECT run_id FROM latest)),
l4 AS (SELECT * FROM l_all WHERE SaleId IS NULL
       OR SaleId IN (SELECT SaleId FROM l_all GROUP BY SaleId HAVING count(*) = 1)),
o_all AS (SELECT DISTINCT OrderId, CustomerId, OrderDate FROM order_headers
          WHERE run_id = (SELECT run_id FROM latest)),
o4raw AS (SELECT * FROM o_all WHERE OrderId IS NULL
          OR OrderId IN (SELECT OrderId FROM o_all GROUP BY OrderId HAVING count(*) = 1)),
o4 AS (
  SELECT OrderId, CustomerId,
         CASE WHEN regexp_matches(trim(OrderDate), '(?s)^(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[ T].*)?$')
              THEN TRY_CAST(
                regexp_extract(trim(OrderDate), '(?s)^(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[ T].*)?$', 1) || '-' ||
                lpad(coalesce(nullif(regexp_extract(trim(OrderDate), '(?s)^(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[ T].*)?$', 2), ''), '1'), 2, '0') || '-' ||
                lpad(coalesce(nullif(regexp_extract(trim(OrderDate), '(?s)^(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[ T].*)?$', 3), ''), '1'), 2, '0')
                AS DATE) END AS OrderDate
  FROM o4raw),
c_all AS (SELECT DISTINCT CustomerId, Active, Name, Address, City, Country, Email FROM customers
          WHERE run_id = (SELECT run_id FROM latest)),
c4 AS (SELECT * FROM c_all WHERE CustomerId IS NULL
       OR CustomerId IN (SELECT CustomerId FROM c_all GROUP BY CustomerId HAVING count(*) = 1)),
p_all AS (SELECT DISTINCT ProductId, Name, ManufacturedCountry, WeightGrams, UnitPrice FROM products
          WHERE run_id = (SELECT run_id FROM latest)),
p4 AS (SELECT * FROM p_all WHERE ProductId IS NULL
       OR ProductId IN (SELECT ProductId FROM p_all GROUP BY ProductId HAVING count(*) = 1))
