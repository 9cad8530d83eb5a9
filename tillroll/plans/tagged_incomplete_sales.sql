-- query: tag_hold_reason
SELECT *, CASE WHEN Quantity_Sold IS NULL THEN 'Qty_Sold Missing' ELSE 'Vendor_ID Missing' END AS Hold_Reason
FROM sale_landing WHERE Quantity_Sold IS NULL OR Vendor_ID IS NULL
