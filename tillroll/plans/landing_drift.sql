-- query: landing_drift_by_day
WITH days AS (
  SELECT Batch_Date, count(*) AS n, row_number() OVER (ORDER BY Batch_Date) AS i FROM sale_landing GROUP BY Batch_Date
), pasts AS (
  SELECT d.i, d.Batch_Date, d.n, sum(p.n) AS past, count(p.n) AS past_days
  FROM days d LEFT JOIN days p ON p.i BETWEEN d.i - 7 AND d.i - 1 GROUP BY ALL
), cells AS (
  SELECT i, c.name AS name, c.value AS value, count(*) AS n
  FROM (SELECT Batch_Date, unnest([
          {'name': 'Product_ID', 'value': Product_ID}, {'name': 'Quantity_Sold', 'value': CAST(Quantity_Sold AS VARCHAR)},
          {'name': 'Vendor_ID', 'value': Vendor_ID}, {'name': 'Sale_Currency', 'value': Sale_Currency}]) AS c
        FROM sale_landing) JOIN days USING (Batch_Date)
  GROUP BY ALL
), before AS (
  SELECT d.i, c.name, c.value, sum(c.n) AS n FROM days d JOIN cells c ON c.i BETWEEN d.i - 7 AND d.i - 1 GROUP BY ALL
), mix AS (
  SELECT coalesce(c.i, b.i) AS i, coalesce(c.name, b.name) AS name, coalesce(c.value, b.value) AS value,
         coalesce(c.n, 0) AS now, coalesce(b.n, 0) AS before
  FROM cells c FULL JOIN before b ON c.i = b.i AND c.name = b.name AND c.value IS NOT DISTINCT FROM b.value
)
SELECT Batch_Date, name AS Column_Name, any_value(n) AS Landed,
       any_value(CASE WHEN past_days > 0 THEN past / past_days END) AS Usual_Landed,
       coalesce(sum(now / n) FILTER (value IS NULL), 0) AS Missing_Share,
       CASE WHEN any_value(past_days) > 0 THEN coalesce(sum(before / past) FILTER (value IS NULL), 0) END AS Usual_Missing_Share,
       sum(abs(now / n - before / past)) / 2 AS Distance
FROM mix JOIN pasts USING (i) GROUP BY Batch_Date, name
