-- query: refine_day_hold
WITH h AS (SELECT Sale_ID, MAX(Quantity_Sold) AS q, MAX(Vendor_ID) AS v
           FROM opening_hold WHERE Sale_ID IS NOT NULL GROUP BY Sale_ID),
l AS (SELECT * FROM sale_landing WHERE Batch_Date = DATE '2026-01-01'),
r AS (SELECT l.Sale_ID, l.Product_ID, COALESCE(l.Quantity_Sold, h.q) AS Quantity_Sold,
             COALESCE(l.Vendor_ID, h.v) AS Vendor_ID, l.Sale_Date, l.Sale_Amount, l.Sale_Currency
      FROM l LEFT JOIN h ON l.Sale_ID = h.Sale_ID)
SELECT *, CASE WHEN Quantity_Sold IS NULL THEN 'Qty_Sold Missing' ELSE 'Vendor_ID Missing' END AS Hold_Reason,
       DATE '2026-01-01' AS Batch_Date
FROM r WHERE Quantity_Sold IS NULL OR Vendor_ID IS NULL
UNION ALL
SELECT Sale_ID, Product_ID, Quantity_Sold, Vendor_ID, Sale_Date, Sale_Amount, Sale_Currency, Hold_Reason,
       DATE '2026-01-01' AS Batch_Date
FROM opening_hold o
WHERE o.Sale_ID IS NULL OR NOT EXISTS (SELECT 1 FROM l WHERE l.Sale_ID = o.Sale_ID)
