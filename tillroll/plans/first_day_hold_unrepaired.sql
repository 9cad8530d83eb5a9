-- query: refine_day_hold_as_written
WITH l AS (SELECT * FROM sale_landing WHERE Batch_Date = DATE '2026-01-01'),
v AS (SELECT Sale_ID FROM l WHERE Quantity_Sold IS NOT NULL AND Vendor_ID IS NOT NULL)
SELECT Sale_ID, Product_ID, Quantity_Sold, Vendor_ID, Sale_Date, Sale_Amount, Sale_Currency,
       CASE WHEN Quantity_Sold IS NULL THEN 'Qty_Sold Missing' ELSE 'Vendor_ID Missing' END AS Hold_Reason,
       Batch_Date
FROM l WHERE Quantity_Sold IS NULL OR Vendor_ID IS NULL
UNION ALL
SELECT Sale_ID, Product_ID, Quantity_Sold, Vendor_ID, Sale_Date, Sale_Amount, Sale_Currency, Hold_Reason,
       DATE '2026-01-01' AS Batch_Date
FROM opening_hold o
WHERE o.Sale_ID IS NULL OR NOT EXISTS (SELECT 1 FROM v WHERE v.Sale_ID = o.Sale_ID)
