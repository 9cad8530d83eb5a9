-- query: count_tickets_by_issue_date
SELECT Issue_Date, COUNT(*) AS Tickets FROM parking_tickets GROUP BY Issue_Date
