-- query: sale_amount_values
SELECT s.Sale_ID, s.Batch_Date, p.Product_Price, s.Quantity_Sold,
       CAST(p.Product_Price AS BIGINT) * CAST(s.Quantity_Sold AS BIGINT) AS Sale_Amount,
       CAST(CAST(p.Product_Price AS BIGINT) * CAST(s.Quantity_Sold AS BIGINT) AS DOUBLE) AS Amount_Double
FROM sale_landing s JOIN product_catalog p ON s.Product_ID = p.Product_ID
WHERE s.Quantity_Sold IS NOT NULL AND s.Vendor_ID IS NOT NULL
