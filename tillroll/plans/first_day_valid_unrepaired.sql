-- query: refine_day_valid_as_written
SELECT * FROM sale_landing
WHERE Batch_Date = DATE '2026-01-01' AND Quantity_Sold IS NOT NULL AND Vendor_ID IS NOT NULL
