-- query: enrich_products_day
WITH h AS (SELECT Sale_ID, MAX(Quantity_Sold) AS q, MAX(Vendor_ID) AS v
           FROM opening_hold WHERE Sale_ID IS NOT NULL GROUP BY Sale_ID),
valid AS (SELECT l.Sale_ID, l.Product_ID, COALESCE(l.Quantity_Sold, h.q) AS Quantity_Sold,
             COALESCE(l.Vendor_ID, h.v) AS Vendor_ID, l.Sale_Date, l.Sale_Amount, l.Sale_Currency, l.Batch_Date
      FROM sale_landing l LEFT JOIN h ON l.Sale_ID = h.Sale_ID
      WHERE l.Batch_Date = DATE '2026-01-01'
        AND COALESCE(l.Quantity_Sold, h.q) IS NOT NULL AND COALESCE(l.Vendor_ID, h.v) IS NOT NULL),
priced AS (SELECT s.Sale_ID, s.Product_ID, p.Product_Name, s.Quantity_Sold, s.Vendor_ID, s.Sale_Date,
       CAST(p.Product_Price AS BIGINT) * CAST(s.Quantity_Sold AS BIGINT) AS Sale_Amount,
       s.Sale_Currency, s.Batch_Date
      FROM valid s JOIN product_catalog p ON s.Product_ID = p.Product_ID)
SELECT * FROM priced
