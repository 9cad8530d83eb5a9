-- query: join_rates_all
SELECT s.Sale_ID, s.Product_ID, p.Product_Name, s.Quantity_Sold, s.Vendor_ID, s.Sale_Date,
       CAST(CAST(p.Product_Price AS BIGINT) * CAST(s.Quantity_Sold AS BIGINT) AS DOUBLE) AS Sale_Amount,
       s.Sale_Currency, s.Batch_Date, v.Vendor_Name,
       r.Currency, r.Currency_Code, r.Exchange_Rate, r.Currency_Updated_Date,
       CASE WHEN r.Exchange_Rate IS NULL OR r.Exchange_Rate = 0 THEN NULL
            ELSE ROUND(CAST(CAST(p.Product_Price AS BIGINT) * CAST(s.Quantity_Sold AS BIGINT) AS DOUBLE)
                       / CAST(r.Exchange_Rate AS DOUBLE), 2) END AS Amount_USD
FROM sale_landing s
JOIN product_catalog p ON s.Product_ID = p.Product_ID
JOIN vendor_master v ON s.Vendor_ID = v.Vendor_ID
JOIN currency_rates r ON s.Sale_Currency = r.Currency_Code
WHERE s.Quantity_Sold IS NOT NULL AND s.Vendor_ID IS NOT NULL
