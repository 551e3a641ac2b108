-- Latest sale lines whose order or product is not in the latest copy.
WITH latest AS (SELECT max(run_id) AS run_id FROM load_runs WHERE status = 'succeeded'),
l AS (SELECT DISTINCT SaleId, OrderId, ProductId FROM order_lines WHERE run_id = (SELECT run_id FROM latest)),
f AS (SELECT l.*,
        EXISTS (SELECT 1 FROM order_headers o WHERE o.run_id = (SELECT run_id FROM latest) AND o.OrderId = l.OrderId) AS ko,
        EXISTS (SELECT 1 FROM products p WHERE p.run_id = (SELECT run_id FROM latest) AND p.ProductId = l.ProductId) AS kp
      FROM l)
SELECT SaleId, OrderId, ProductId,
       CASE WHEN NOT ko AND NOT kp THEN 'both' WHEN NOT ko THEN 'order' ELSE 'product' END AS missing
FROM f WHERE NOT ko OR NOT kp
