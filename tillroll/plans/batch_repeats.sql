-- query: repeated_sales_in_batch
WITH d AS (SELECT Batch_Date, Sale_ID, COUNT(*) AS c FROM sale_landing WHERE Sale_ID IS NOT NULL
           GROUP BY Sale_ID, Product_ID, Quantity_Sold, Vendor_ID, Sale_Date, Sale_Amount, Sale_Currency, Batch_Date)
SELECT Batch_Date, Sale_ID, SUM(c) AS Copies, COUNT(*) AS Versions
FROM d GROUP BY Batch_Date, Sale_ID HAVING SUM(c) >= 2
