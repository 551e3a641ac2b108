-- Keys a landed run carries with several distinct rows (NULL equal to NULL), per table and run.
WITH x AS (
  SELECT 'customers' AS table_name, run_id, CustomerId AS key_value, count(*) AS n
  FROM customers WHERE CustomerId IS NOT NULL
  GROUP BY run_id, CustomerId, Active, Name, Address, City, Country, Email
  UNION ALL
  SELECT 'products', run_id, ProductId, count(*) FROM products WHERE ProductId IS NOT NULL
  GROUP BY run_id, ProductId, Name, ManufacturedCountry, WeightGrams, UnitPrice
  UNION ALL
  SELECT 'order_headers', run_id, OrderId, count(*) FROM order_headers WHERE OrderId IS NOT NULL
  GROUP BY run_id, OrderId, CustomerId, OrderDate
  UNION ALL
  SELECT 'order_lines', run_id, SaleId, count(*) FROM order_lines WHERE SaleId IS NOT NULL
  GROUP BY run_id, SaleId, OrderId, ProductId, Quantity)
SELECT table_name, run_id, key_value, count(*) AS distinct_rows, CAST(sum(n) AS BIGINT) AS total_rows
FROM x GROUP BY 1, 2, 3 HAVING count(*) >= 2
