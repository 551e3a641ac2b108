-- needs: latest_copy
-- Products no latest sale line references.
SELECT ProductId, Name, UnitPrice FROM p4
WHERE ProductId IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM l4 WHERE l4.ProductId = p4.ProductId)
