-- needs: latest_copy
-- Per order month, the product name(s) with the most units, NULL totals ranked last.
SELECT Order_MonthYear, Name, total_quantity
FROM (
  SELECT strftime(o.OrderDate, '%b-%Y') AS Order_MonthYear, p.Name,
         CAST(sum(l4.Quantity) AS BIGINT) AS total_quantity
  FROM l4 JOIN o4 o ON l4.OrderId = o.OrderId JOIN p4 p ON l4.ProductId = p.ProductId
  GROUP BY 1, 2)
QUALIFY rank() OVER (PARTITION BY Order_MonthYear ORDER BY total_quantity DESC NULLS LAST) = 1
