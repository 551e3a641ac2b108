-- needs: latest_copy
-- Customers no latest order references.
SELECT CustomerId, Name, Active FROM c4
WHERE CustomerId IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM o4raw o WHERE o.CustomerId = c4.CustomerId)
