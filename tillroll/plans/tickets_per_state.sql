-- query: ticket_counts_by_column
SELECT CAST(Registration_State AS VARCHAR) AS Value, COUNT(*) AS Tickets FROM parking_tickets GROUP BY 1
