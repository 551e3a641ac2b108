-- needs: latest_copy
-- Recency, frequency and monetary scores 1 to 5.
WITH per AS (
  SELECT c.CustomerId, CAST(date_diff('day', max(o.OrderDate), DATE '2024-01-01') AS INTEGER) AS recency_days,
         count(DISTINCT o.OrderId) AS frequency, CAST(sum(p.UnitPrice * l4.Quantity) AS BIGINT) AS monetary
  FROM l4 JOIN o4 o ON l4.OrderId = o.OrderId JOIN c4 c ON o.CustomerId = c.CustomerId
          JOIN p4 p ON l4.ProductId = p.ProductId
  GROUP BY 1),
k AS (SELECT * FROM per WHERE recency_days IS NOT NULL AND frequency IS NOT NULL AND monetary IS NOT NULL),
n AS (SELECT count(*) AS n FROM k)
SELECT CustomerId, recency_days, frequency, monetary,
  CAST(least(5, 1 + (5 * (SELECT count(*) FROM k k2 WHERE k2.recency_days > k.recency_days)) // (SELECT n FROM n)) AS INTEGER) AS r_score,
  CAST(least(5, 1 + (5 * (SELECT count(*) FROM k k2 WHERE k2.frequency < k.frequency)) // (SELECT n FROM n)) AS INTEGER) AS f_score,
  CAST(least(5, 1 + (5 * (SELECT count(*) FROM k k2 WHERE k2.monetary < k.monetary)) // (SELECT n FROM n)) AS INTEGER) AS m_score
FROM k
