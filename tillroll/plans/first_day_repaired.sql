-- query: repair_from_hold
WITH h AS (SELECT Sale_ID, MAX(Quantity_Sold) AS q, MAX(Vendor_ID) AS v
           FROM opening_hold WHERE Sale_ID IS NOT NULL GROUP BY Sale_ID)
SELECT l.Sale_ID, l.Product_ID, COALESCE(l.Quantity_Sold, h.q) AS Quantity_Sold,
       COALESCE(l.Vendor_ID, h.v) AS Vendor_ID, l.Sale_Date, l.Sale_Amount, l.Sale_Currency, l.Batch_Date,
       COALESCE((l.Quantity_Sold IS NULL AND h.q IS NOT NULL) OR (l.Vendor_ID IS NULL AND h.v IS NOT NULL), FALSE) AS Repaired
FROM sale_landing l LEFT JOIN h ON l.Sale_ID = h.Sale_ID
WHERE l.Batch_Date = DATE '2026-01-01'
