-- needs: silver
-- Keys whose silver row and latest source rows disagree.
SELECT table_name, key_value, state, CASE WHEN state = 'stale' THEN columns END AS stale_columns FROM (
SELECT 'customers' AS table_name, coalesce(s.CustomerId, t.CustomerId) AS key_value,
       CASE WHEN count(DISTINCT s.n) > 1 THEN 'conflict' WHEN count(s.n) = 0 THEN 'only_silver' WHEN count(t.CustomerId) = 0 THEN 'only_source'
            ELSE 'stale' END AS state,
       list_filter([CASE WHEN any_value(t.Active) IS DISTINCT FROM any_value(s.Active) THEN 'Active' END, CASE WHEN any_value(t.Name) IS DISTINCT FROM any_value(s.Name) THEN 'Name' END, CASE WHEN any_value(t.Address) IS DISTINCT FROM any_value(s.Address) THEN 'Address' END, CASE WHEN any_value(t.City) IS DISTINCT FROM any_value(s.City) THEN 'City' END, CASE WHEN any_value(t.Country) IS DISTINCT FROM any_value(s.Country) THEN 'Country' END, CASE WHEN any_value(t.Email) IS DISTINCT FROM any_value(s.Email) THEN 'Email' END], lambda c: c IS NOT NULL) AS columns
FROM silver_customers t FULL JOIN (SELECT CustomerId, Active, Name, Address, City, Country, Email, row_number() OVER () AS n
  FROM (SELECT DISTINCT CustomerId, Active, Name, Address, City, Country, Email FROM customers WHERE run_id = (SELECT max(run_id) FROM load_runs WHERE status = 'succeeded'))) s ON s.CustomerId = t.CustomerId
WHERE coalesce(s.CustomerId, t.CustomerId) IS NOT NULL GROUP BY coalesce(s.CustomerId, t.CustomerId)
UNION ALL
SELECT 'products' AS table_name, coalesce(s.ProductId, t.ProductId) AS key_value,
       CASE WHEN count(DISTINCT s.n) > 1 THEN 'conflict' WHEN count(s.n) = 0 THEN 'only_silver' WHEN count(t.ProductId) = 0 THEN 'only_source'
            ELSE 'stale' END AS state,
       list_filter([CASE WHEN any_value(t.Name) IS DISTINCT FROM any_value(s.Name) THEN 'Name' END, CASE WHEN any_value(t.ManufacturedCountry) IS DISTINCT FROM any_value(s.ManufacturedCountry) THEN 'ManufacturedCountry' END, CASE WHEN any_value(t.WeightGrams) IS DISTINCT FROM any_value(s.WeightGrams) THEN 'WeightGrams' END, CASE WHEN any_value(t.UnitPrice) IS DISTINCT FROM any_value(s.UnitPrice) THEN 'UnitPrice' END], lambda c: c IS NOT NULL) AS columns
FROM silver_products t FULL JOIN (SELECT ProductId, Name, ManufacturedCountry, WeightGrams, UnitPrice, row_number() OVER () AS n
  FROM (SELECT DISTINCT ProductId, Name, ManufacturedCountry, WeightGrams, UnitPrice FROM products WHERE run_id = (SELECT max(run_id) FROM load_runs WHERE status = 'succeeded'))) s ON s.ProductId = t.ProductId
WHERE coalesce(s.ProductId, t.ProductId) IS NOT NULL GROUP BY coalesce(s.ProductId, t.ProductId)
UNION ALL
SELECT 'order_headers' AS table_name, coalesce(s.OrderId, t.OrderId) AS key_value,
       CASE WHEN count(DISTINCT s.n) > 1 THEN 'conflict' WHEN count(s.n) = 0 THEN 'only_silver' WHEN count(t.OrderId) = 0 THEN 'only_source'
            ELSE 'stale' END AS state,
       list_filter([CASE WHEN any_value(t.CustomerId) IS DISTINCT FROM any_value(s.CustomerId) THEN 'CustomerId' END, CASE WHEN any_value(t.OrderDate) IS DISTINCT FROM any_value(s.OrderDate) THEN 'OrderDate' END], lambda c: c IS NOT NULL) AS columns
FROM silver_orders t FULL JOIN (SELECT OrderId, CustomerId, CASE WHEN regexp_matches(trim(OrderDate), '(?s)^(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[ T].*)?$')
              THEN TRY_CAST(
                regexp_extract(trim(OrderDate), '(?s)^(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[ T].*)?$', 1) || '-' ||
                lpad(coalesce(nullif(regexp_extract(trim(OrderDate), '(?s)^(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[ T].*)?$', 2), ''), '1'), 2, '0') || '-' ||
                lpad(coalesce(nullif(regexp_extract(trim(OrderDate), '(?s)^(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[ T].*)?$', 3), ''), '1'), 2, '0')
                AS DATE) END AS OrderDate, row_number() OVER () AS n
  FROM (SELECT DISTINCT OrderId, CustomerId, OrderDate FROM order_headers WHERE run_id = (SELECT max(run_id) FROM load_runs WHERE status = 'succeeded'))) s ON s.OrderId = t.OrderId
WHERE coalesce(s.OrderId, t.OrderId) IS NOT NULL GROUP BY coalesce(s.OrderId, t.OrderId)
UNION ALL
SELECT 'order_lines' AS table_name, coalesce(s.SaleId, t.SaleId) AS key_value,
       CASE WHEN count(DISTINCT s.n) > 1 THEN 'conflict' WHEN count(s.n) = 0 THEN 'only_silver' WHEN count(t.SaleId) = 0 THEN 'only_source'
            ELSE 'stale' END AS state,
       list_filter([CASE WHEN any_value(t.OrderId) IS DISTINCT FROM any_value(s.OrderId) THEN 'OrderId' END, CASE WHEN any_value(t.ProductId) IS DISTINCT FROM any_value(s.ProductId) THEN 'ProductId' END, CASE WHEN any_value(t.Quantity) IS DISTINCT FROM any_value(s.Quantity) THEN 'Quantity' END], lambda c: c IS NOT NULL) AS columns
FROM silver_sales t FULL JOIN (SELECT SaleId, OrderId, ProductId, Quantity, row_number() OVER () AS n
  FROM (SELECT DISTINCT SaleId, OrderId, ProductId, Quantity FROM order_lines WHERE run_id = (SELECT max(run_id) FROM load_runs WHERE status = 'succeeded'))) s ON s.SaleId = t.SaleId
WHERE coalesce(s.SaleId, t.SaleId) IS NOT NULL GROUP BY coalesce(s.SaleId, t.SaleId)
) WHERE state <> 'stale' OR len(columns) > 0
