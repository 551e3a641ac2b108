-- needs: silver
-- The four gold reports over the silver tables, one below the other.
WITH x AS (
  SELECT l.SaleId, l.OrderId, o.CustomerId, o.OrderDate, p.ProductId, p.Name, p.UnitPrice * l.Quantity AS revenue
  FROM silver_sales l JOIN silver_orders o ON l.OrderId = o.OrderId JOIN silver_products p ON l.ProductId = p.ProductId),
m AS (SELECT strftime(OrderDate, '%b-%Y') AS Order_MonthYear, Name, count(SaleId) AS total_sales FROM x GROUP BY 1, 2),
top AS (SELECT *, rank() OVER (PARTITION BY Order_MonthYear ORDER BY total_sales DESC) AS r FROM m),
last AS (SELECT (started_at AT TIME ZONE 'UTC') + INTERVAL 330 MINUTE AS stamp FROM load_runs WHERE status = 'succeeded'
         ORDER BY run_id DESC LIMIT 1)
SELECT 'top_sold_products' AS report, Order_MonthYear, CAST(NULL AS INTEGER) AS Order_Year, CAST(NULL AS BIGINT) AS CustomerId,
       CAST(NULL AS BIGINT) AS ProductId, Name, total_sales, CAST(NULL AS BIGINT) AS total_revenue,
       CAST(NULL AS BIGINT) AS TotalRevenuePerCustomer, CAST(NULL AS BIGINT) AS customer_count,
       (SELECT stamp FROM last) AS InsertedDatetime
FROM top WHERE r = 1
UNION ALL
SELECT 'yearly_revenue', NULL, CAST(year(OrderDate) AS INTEGER), NULL, NULL, Name, NULL, CAST(sum(revenue) AS BIGINT), NULL, NULL, NULL
FROM x GROUP BY year(OrderDate), Name
UNION ALL
SELECT 'customer_lifetime_value', NULL, NULL, c.CustomerId, NULL, c.Name, NULL, NULL, CAST(sum(revenue) AS BIGINT), NULL, NULL
FROM x JOIN silver_customers c ON x.CustomerId = c.CustomerId GROUP BY c.CustomerId, c.Name
UNION ALL
SELECT 'product_customer_count', NULL, NULL, NULL, x.ProductId, x.Name, NULL, NULL, NULL, count(*), NULL
FROM x JOIN silver_customers c ON x.CustomerId = c.CustomerId GROUP BY x.ProductId, x.Name
