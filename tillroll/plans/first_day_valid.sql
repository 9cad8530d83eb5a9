-- query: refine_day_valid
WITH h AS (SELECT Sale_ID, MAX(Quantity_Sold) AS q, MAX(Vendor_ID) AS v
           FROM opening_hold WHERE Sale_ID IS NOT NULL GROUP BY Sale_ID),
r AS (SELECT l.Sale_ID, l.Product_ID, COALESCE(l.Quantity_Sold, h.q) AS Quantity_Sold,
             COALESCE(l.Vendor_ID, h.v) AS Vendor_ID, l.Sale_Date, l.Sale_Amount, l.Sale_Currency, l.Batch_Date
      FROM sale_landing l LEFT JOIN h ON l.Sale_ID = h.Sale_ID
      WHERE l.Batch_Date = DATE '2026-01-01')
SELECT * FROM r WHERE Quantity_Sold IS NOT NULL AND Vendor_ID IS NOT NULL
