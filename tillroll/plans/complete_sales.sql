-- query: filter_complete_sales
SELECT * FROM sale_landing WHERE Quantity_Sold IS NOT NULL AND Vendor_ID IS NOT NULL
