-- query: amount_usd_values
WITH a AS (
  SELECT s.Sale_ID, s.Batch_Date,
         CAST(CAST(p.Product_Price AS BIGINT) * CAST(s.Quantity_Sold AS BIGINT) AS DOUBLE) AS Sale_Amount,
         r.Exchange_Rate
  FROM sale_landing s
  JOIN product_catalog p ON s.Product_ID = p.Product_ID
  JOIN vendor_master v ON s.Vendor_ID = v.Vendor_ID
  JOIN currency_rates r ON s.Sale_Currency = r.Currency_Code
  WHERE s.Quantity_Sold IS NOT NULL AND s.Vendor_ID IS NOT NULL)
SELECT Sale_ID, Batch_Date, Sale_Amount, Exchange_Rate,
       CASE WHEN Exchange_Rate IS NULL OR Exchange_Rate = 0 THEN NULL
            ELSE ROUND(Sale_Amount / CAST(Exchange_Rate AS DOUBLE), 2) END AS Amount_USD
FROM a
