-- needs: latest_copy
-- Every subtotal straight from the joined lines.
WITH x AS (
  SELECT CAST(year(o4.OrderDate) AS INTEGER) AS order_year, lower(regexp_replace(c4.Country, '^\s+|\s+$', '', 'g')) AS country, p4.Name AS product_name,
         c4.CustomerId, p4.UnitPrice * l4.Quantity AS revenue
  FROM l4 JOIN o4 ON l4.OrderId = o4.OrderId JOIN c4 ON o4.CustomerId = c4.CustomerId JOIN p4 ON l4.ProductId = p4.ProductId)
SELECT list_filter([CASE WHEN grouping(order_year) = 0 THEN 'order_year' END, CASE WHEN grouping(country) = 0 THEN 'country' END,
                    CASE WHEN grouping(product_name) = 0 THEN 'product_name' END], lambda n: n IS NOT NULL) AS grouped,
       order_year, country, product_name, count(DISTINCT CustomerId) AS customers, count(*) AS lines,
       CAST(sum(revenue) AS BIGINT) AS revenue
FROM x GROUP BY CUBE (order_year, country, product_name)
