-- query: scan_day_landing
SELECT * FROM sale_landing WHERE Batch_Date = DATE '2026-02-02'
