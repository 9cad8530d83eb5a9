-- query: batch_day_labels
WITH f AS (SELECT File_Name, regexp_extract(File_Name, 'SalesDump_([0-9]{8})', 1) AS Label, COUNT(*) AS Lines
           FROM landing_lines GROUP BY File_Name)
SELECT File_Name, Label, CAST(strptime(Label, '%d%m%Y') AS DATE) AS Batch_Date,
       CAST(strptime(Label, '%d%m%Y') AS DATE) - 1 AS Previous_Date,
       strftime(CAST(strptime(Label, '%d%m%Y') AS DATE) - 1, '%d%m%Y') AS Previous_Label, Lines
FROM f
