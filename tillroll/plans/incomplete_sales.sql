-- query: filter_incomplete_sales
SELECT * FROM sale_landing WHERE Quantity_Sold IS NULL OR Vendor_ID IS NULL
