-- query: currency_mismatch_sales
SELECT s.Sale_ID, s.Batch_Date, s.Product_ID, s.Sale_Currency, p.Product_Price_Currency
FROM sale_landing s JOIN product_catalog p ON s.Product_ID = p.Product_ID
WHERE s.Quantity_Sold IS NOT NULL AND s.Vendor_ID IS NOT NULL
  AND s.Sale_Currency IS NOT NULL AND p.Product_Price_Currency IS NOT NULL
  AND s.Sale_Currency <> p.Product_Price_Currency
