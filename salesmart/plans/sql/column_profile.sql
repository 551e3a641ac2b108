-- Non-NULL, NULL and distinct counts per column of the latest landed copies.
WITH latest AS (SELECT max(run_id) AS run_id FROM load_runs WHERE status = 'succeeded'),
c AS (SELECT * EXCLUDE (run_id) FROM customers WHERE run_id = (SELECT run_id FROM latest)),
p AS (SELECT * EXCLUDE (run_id) FROM products WHERE run_id = (SELECT run_id FROM latest)),
o AS (SELECT * EXCLUDE (run_id) FROM order_headers WHERE run_id = (SELECT run_id FROM latest)),
l AS (SELECT * EXCLUDE (run_id) FROM order_lines WHERE run_id = (SELECT run_id FROM latest))
SELECT 'customers' AS table_name, 'CustomerId' AS column_name, count(CustomerId) AS non_null, count(*) - count(CustomerId) AS nulls, count(DISTINCT CustomerId) AS distinct_values FROM c
UNION ALL SELECT 'customers', 'Active', count(Active), count(*) - count(Active), count(DISTINCT Active) FROM c
UNION ALL SELECT 'customers', 'Name', count(Name), count(*) - count(Name), count(DISTINCT Name) FROM c
UNION ALL SELECT 'customers', 'Address', count(Address), count(*) - count(Address), count(DISTINCT Address) FROM c
UNION ALL SELECT 'customers', 'City', count(City), count(*) - count(City), count(DISTINCT City) FROM c
UNION ALL SELECT 'customers', 'Country', count(Country), count(*) - count(Country), count(DISTINCT Country) FROM c
UNION ALL SELECT 'customers', 'Email', count(Email), count(*) - count(Email), count(DISTINCT Email) FROM c
UNION ALL SELECT 'products', 'ProductId', count(ProductId), count(*) - count(ProductId), count(DISTINCT ProductId) FROM p
UNION ALL SELECT 'products', 'Name', count(Name), count(*) - count(Name), count(DISTINCT Name) FROM p
UNION ALL SELECT 'products', 'ManufacturedCountry', count(ManufacturedCountry), count(*) - count(ManufacturedCountry), count(DISTINCT ManufacturedCountry) FROM p
UNION ALL SELECT 'products', 'WeightGrams', count(WeightGrams), count(*) - count(WeightGrams), count(DISTINCT WeightGrams) FROM p
UNION ALL SELECT 'products', 'UnitPrice', count(UnitPrice), count(*) - count(UnitPrice), count(DISTINCT UnitPrice) FROM p
UNION ALL SELECT 'order_headers', 'OrderId', count(OrderId), count(*) - count(OrderId), count(DISTINCT OrderId) FROM o
UNION ALL SELECT 'order_headers', 'CustomerId', count(CustomerId), count(*) - count(CustomerId), count(DISTINCT CustomerId) FROM o
UNION ALL SELECT 'order_headers', 'OrderDate', count(OrderDate), count(*) - count(OrderDate), count(DISTINCT OrderDate) FROM o
UNION ALL SELECT 'order_lines', 'SaleId', count(SaleId), count(*) - count(SaleId), count(DISTINCT SaleId) FROM l
UNION ALL SELECT 'order_lines', 'OrderId', count(OrderId), count(*) - count(OrderId), count(DISTINCT OrderId) FROM l
UNION ALL SELECT 'order_lines', 'ProductId', count(ProductId), count(*) - count(ProductId), count(DISTINCT ProductId) FROM l
UNION ALL SELECT 'order_lines', 'Quantity', count(Quantity), count(*) - count(Quantity), count(DISTINCT Quantity) FROM l
