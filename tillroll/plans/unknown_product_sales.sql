-- query: unmatched_product_sales
SELECT * FROM sale_landing s
WHERE s.Quantity_Sold IS NOT NULL AND s.Vendor_ID IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM product_catalog p WHERE p.Product_ID = s.Product_ID)
