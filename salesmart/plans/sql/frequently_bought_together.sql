-- needs: latest_copy
-- Product pairs in at least five baskets, with support, confidence and lift.
WITH b AS (SELECT DISTINCT l4.OrderId, l4.ProductId FROM l4 JOIN o4 ON l4.OrderId = o4.OrderId
           WHERE l4.ProductId IS NOT NULL),
n AS (SELECT count(DISTINCT OrderId) AS n FROM b),
i AS (SELECT ProductId, count(*) AS c FROM b GROUP BY 1),
p AS (SELECT x.ProductId AS product_a, y.ProductId AS product_b, count(*) AS orders_together
      FROM b x JOIN b y ON x.OrderId = y.OrderId AND x.ProductId < y.ProductId
      GROUP BY 1, 2 HAVING count(*) >= 5)
SELECT product_a, product_b, orders_together,
       CAST(orders_together AS DOUBLE) / (SELECT n FROM n) AS support,
       CAST(orders_together AS DOUBLE) / ia.c AS confidence,
       (CAST(orders_together AS DOUBLE) / ia.c) / (CAST(ib.c AS DOUBLE) / (SELECT n FROM n)) AS lift
FROM p JOIN i ia ON ia.ProductId = p.product_a JOIN i ib ON ib.ProductId = p.product_b
