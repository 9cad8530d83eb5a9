-- query: tickets_by_issue_month
SELECT CAST(date_trunc('month', CASE WHEN regexp_full_match(Issue_Date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                               THEN try_strptime(Issue_Date, '%m/%d/%Y') END) AS DATE) AS Month,
       COUNT(*) AS Tickets
FROM parking_tickets GROUP BY 1
