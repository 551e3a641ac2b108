-- needs: latest_copy
-- Per ordering customer: orders, first and last date, distinct products.
WITH ko AS (SELECT o.* FROM o4 o JOIN c4 c ON o.CustomerId = c.CustomerId WHERE o.OrderId IS NOT NULL)
SELECT ko.CustomerId, count(DISTINCT ko.OrderId) AS orders, min(ko.OrderDate) AS first_order,
       max(ko.OrderDate) AS last_order,
       coalesce((SELECT count(DISTINCT l4.ProductId) FROM l4 JOIN ko k2 ON l4.OrderId = k2.OrderId
                 WHERE k2.CustomerId = ko.CustomerId), 0) AS distinct_products
FROM ko GROUP BY ko.CustomerId
