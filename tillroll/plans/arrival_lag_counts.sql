-- query: sale_date_lag_histogram
SELECT Batch_Date,
       CAST(Batch_Date - CAST(timezone('UTC', Sale_Date) AS DATE) AS INTEGER) AS Lag_Days,
       COUNT(*) AS Rows
FROM sale_landing GROUP BY ALL
