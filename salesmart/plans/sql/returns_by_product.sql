-- needs: latest_copy
-- Returned lines, units, value and rate per product.
SELECT l4.ProductId, count(*) FILTER (WHERE Quantity < 0) AS return_lines,
       CAST(sum(-Quantity) FILTER (WHERE Quantity < 0) AS BIGINT) AS units_returned,
       CAST(sum(-Quantity * p.UnitPrice) FILTER (WHERE Quantity < 0) AS BIGINT) AS value_returned,
       CAST(count(*) FILTER (WHERE Quantity < 0) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS return_rate
FROM l4 JOIN p4 p ON l4.ProductId = p.ProductId
GROUP BY 1 HAVING count(*) FILTER (WHERE Quantity < 0) > 0
