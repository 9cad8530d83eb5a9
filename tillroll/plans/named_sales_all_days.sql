-- query: join_vendors_all
SELECT s.Sale_ID, s.Product_ID, p.Product_Name, s.Quantity_Sold, s.Vendor_ID, s.Sale_Date,
       CAST(p.Product_Price AS BIGINT) * CAST(s.Quantity_Sold AS BIGINT) AS Sale_Amount,
       s.Sale_Currency, s.Batch_Date, v.Vendor_Name
FROM sale_landing s
JOIN product_catalog p ON s.Product_ID = p.Product_ID
JOIN vendor_master v ON s.Vendor_ID = v.Vendor_ID
WHERE s.Quantity_Sold IS NOT NULL AND s.Vendor_ID IS NOT NULL
