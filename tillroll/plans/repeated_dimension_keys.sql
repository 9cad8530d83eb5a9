-- query: duplicate_dimension_keys
SELECT 'product' AS Dimension, Product_ID AS Key, COUNT(*) AS Listings FROM product_catalog GROUP BY Product_ID HAVING COUNT(*) >= 2
UNION ALL
SELECT 'vendor', Vendor_ID, COUNT(*) FROM vendor_master GROUP BY Vendor_ID HAVING COUNT(*) >= 2
UNION ALL
SELECT 'rate', Currency_Code, COUNT(*) FROM currency_rates GROUP BY Currency_Code HAVING COUNT(*) >= 2
