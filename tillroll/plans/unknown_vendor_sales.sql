-- query: unmatched_vendor_sales
SELECT s.Sale_ID, s.Product_ID, p.Product_Name, s.Quantity_Sold, s.Vendor_ID, s.Sale_Date,
       CAST(p.Product_Price AS BIGINT) * CAST(s.Quantity_Sold AS BIGINT) AS Sale_Amount,
       s.Sale_Currency, s.Batch_Date
FROM sale_landing s JOIN product_catalog p ON s.Product_ID = p.Product_ID
WHERE s.Quantity_Sold IS NOT NULL AND s.Vendor_ID IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM vendor_master v WHERE v.Vendor_ID = s.Vendor_ID)
