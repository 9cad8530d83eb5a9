-- query: count_tickets
SELECT COUNT(*) AS Rows FROM parking_tickets
