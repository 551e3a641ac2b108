-- Runs 2 and 4 compared line by line.
WITH l AS (SELECT DISTINCT SaleId, OrderId, ProductId, Quantity, run_id FROM order_lines WHERE run_id IN (2, 4)),
lx AS (SELECT SaleId FROM l WHERE SaleId IS NOT NULL GROUP BY SaleId, run_id HAVING count(*) > 1),
p AS (SELECT DISTINCT ProductId, Name, ManufacturedCountry, WeightGrams, UnitPrice, run_id FROM products WHERE run_id IN (2, 4)),
px AS (SELECT ProductId FROM p WHERE ProductId IS NOT NULL GROUP BY ProductId, run_id HAVING count(*) > 1),
pp AS (SELECT * FROM p WHERE ProductId IS NOT NULL AND ProductId NOT IN (SELECT ProductId FROM px)),
x AS (SELECT l.SaleId, l.ProductId, l.run_id, coalesce(l.Quantity, 0) AS q, coalesce(pp.UnitPrice, 0) AS price
      FROM l LEFT JOIN pp ON l.ProductId = pp.ProductId AND l.run_id = pp.run_id
      WHERE l.ProductId IS NOT NULL AND (l.SaleId IS NULL OR l.SaleId NOT IN (SELECT SaleId FROM lx))),
j AS (SELECT coalesce(a.ProductId, b.ProductId) AS ProductId, a.q AS q0, a.price AS p0, b.q AS q1, b.price AS p1,
             a.ProductId IS NOT NULL AS was, b.ProductId IS NOT NULL AS is_now
      FROM (SELECT * FROM x WHERE run_id = 2) a FULL JOIN (SELECT * FROM x WHERE run_id = 4) b
           ON a.SaleId = b.SaleId AND a.ProductId = b.ProductId)
SELECT ProductId, CAST(coalesce(sum(q0 * p0), 0) AS BIGINT) AS revenue_before,
       CAST(coalesce(sum(q1 * p1) FILTER (NOT was), 0) AS BIGINT) AS added,
       CAST(-coalesce(sum(q0 * p0) FILTER (NOT is_now), 0) AS BIGINT) AS removed,
       CAST(coalesce(sum((q1 - q0) * p0) FILTER (was AND is_now), 0) AS BIGINT) AS quantity_effect,
       CAST(coalesce(sum(q1 * (p1 - p0)) FILTER (was AND is_now), 0) AS BIGINT) AS price_effect,
       CAST(coalesce(sum(q1 * p1), 0) AS BIGINT) AS revenue_after
FROM j GROUP BY ProductId
