-- needs: latest_copy
-- Distinct (SaleId, OrderId) lines of succeeded runs per order month of the latest clean orders.
SELECT date_trunc('month', o.OrderDate)::DATE AS order_month, count(*) AS lines
FROM (SELECT DISTINCT SaleId, OrderId FROM order_lines
      WHERE SaleId IS NOT NULL AND run_id IN (SELECT run_id FROM load_runs WHERE status = 'succeeded')) l
JOIN o4 o ON l.OrderId = o.OrderId
WHERE o.OrderDate IS NOT NULL
GROUP BY 1
