-- query: write_day_partition
SELECT * FROM sale_landing WHERE Batch_Date <> DATE '2026-01-15'
UNION ALL
SELECT * FROM sale_landing
WHERE Batch_Date = DATE '2026-01-15' AND Quantity_Sold IS NOT NULL AND Vendor_ID IS NOT NULL
