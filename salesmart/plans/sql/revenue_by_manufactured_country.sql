-- needs: latest_copy
-- Products sold, units and revenue per normalised country of manufacture.
SELECT lower(regexp_replace(p.ManufacturedCountry, '^\s+|\s+$', '', 'g')) AS country,
       count(DISTINCT p.ProductId) AS products, CAST(sum(l4.Quantity) AS BIGINT) AS units,
       CAST(sum(p.UnitPrice * l4.Quantity) AS BIGINT) AS revenue
FROM l4 JOIN o4 o ON l4.OrderId = o.OrderId JOIN p4 p ON l4.ProductId = p.ProductId
GROUP BY 1
