-- needs: latest_copy
-- One row per sale line with known order and product; customer where known.
SELECT l4.SaleId, l4.OrderId, o.OrderDate, o.CustomerId, c.Name AS CustomerName, c.Country,
       l4.ProductId, p.Name AS ProductName, p.UnitPrice, l4.Quantity,
       p.UnitPrice * l4.Quantity AS Amount
FROM l4 JOIN o4 o ON l4.OrderId = o.OrderId
        JOIN p4 p ON l4.ProductId = p.ProductId
        LEFT JOIN c4 c ON o.CustomerId = c.CustomerId
