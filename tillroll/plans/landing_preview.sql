-- query: preview_landing
SELECT * FROM sale_landing
ORDER BY Sale_ID NULLS LAST, Batch_Date NULLS LAST, Product_ID NULLS LAST, Quantity_Sold NULLS LAST,
         Vendor_ID NULLS LAST, Sale_Date NULLS LAST, Sale_Amount NULLS LAST, Sale_Currency NULLS LAST
LIMIT 20
