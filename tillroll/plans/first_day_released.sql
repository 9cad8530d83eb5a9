-- query: refine_day_released
WITH h AS (SELECT Sale_ID, MAX(Quantity_Sold) AS q, MAX(Vendor_ID) AS v
           FROM opening_hold WHERE Sale_ID IS NOT NULL GROUP BY Sale_ID),
r AS (SELECT l.Sale_ID, COALESCE(l.Quantity_Sold, h.q) AS Quantity_Sold, COALESCE(l.Vendor_ID, h.v) AS Vendor_ID
      FROM sale_landing l LEFT JOIN h ON l.Sale_ID = h.Sale_ID
      WHERE l.Batch_Date = DATE '2026-01-01')
SELECT DISTINCT r.Sale_ID, DATE '2026-01-01' AS Batch_Date
FROM r JOIN h ON r.Sale_ID = h.Sale_ID
WHERE r.Quantity_Sold IS NOT NULL AND r.Vendor_ID IS NOT NULL
