-- needs: latest_copy
-- Shipped weight (positive quantities) per normalised customer country.
SELECT lower(regexp_replace(c.Country, '^\s+|\s+$', '', 'g')) AS country, count(*) AS lines,
       CAST(sum(p.WeightGrams * l4.Quantity) AS BIGINT) AS weight_grams
FROM l4 JOIN o4 o ON l4.OrderId = o.OrderId JOIN c4 c ON o.CustomerId = c.CustomerId
        JOIN p4 p ON l4.ProductId = p.ProductId
WHERE l4.Quantity > 0
GROUP BY 1
