-- query: profile_tickets
SELECT Issue_Date, COUNT(*) AS Tickets, (SELECT COUNT(*) FROM parking_tickets) AS Total_Rows
FROM parking_tickets GROUP BY Issue_Date
