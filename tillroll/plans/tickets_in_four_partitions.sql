-- query: coalesce_partitions
SELECT * FROM parking_tickets
