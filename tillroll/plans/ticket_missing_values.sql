-- query: ticket_null_counts
SELECT 1 AS Position, 'Summons_Number' AS Column_Name, COUNT(*) FILTER (WHERE Summons_Number IS NULL) AS Nulls, COUNT(*) AS Rows FROM parking_tickets
UNION ALL
SELECT 2 AS Position, 'Plate_ID' AS Column_Name, COUNT(*) FILTER (WHERE Plate_ID IS NULL) AS Nulls, COUNT(*) AS Rows FROM parking_tickets
UNION ALL
SELECT 3 AS Position, 'Registration_State' AS Column_Name, COUNT(*) FILTER (WHERE Registration_State IS NULL) AS Nulls, COUNT(*) AS Rows FROM parking_tickets
UNION ALL
SELECT 4 AS Position, 'Plate_Type' AS Column_Name, COUNT(*) FILTER (WHERE Plate_Type IS NULL) AS Nulls, COUNT(*) AS Rows FROM parking_tickets
UNION ALL
SELECT 5 AS Position, 'Issue_Date' AS Column_Name, COUNT(*) FILTER (WHERE Issue_Date IS NULL) AS Nulls, COUNT(*) AS Rows FROM parking_tickets
UNION ALL
SELECT 6 AS Position, 'Violation_Code' AS Column_Name, COUNT(*) FILTER (WHERE Violation_Code IS NULL) AS Nulls, COUNT(*) AS Rows FROM parking_tickets
UNION ALL
SELECT 7 AS Position, 'Vehicle_Body_Type' AS Column_Name, COUNT(*) FILTER (WHERE Vehicle_Body_Type IS NULL) AS Nulls, COUNT(*) AS Rows FROM parking_tickets
UNION ALL
SELECT 8 AS Position, 'Vehicle_Make' AS Column_Name, COUNT(*) FILTER (WHERE Vehicle_Make IS NULL) AS Nulls, COUNT(*) AS Rows FROM parking_tickets
UNION ALL
SELECT 9 AS Position, 'Issuing_Agency' AS Column_Name, COUNT(*) FILTER (WHERE Issuing_Agency IS NULL) AS Nulls, COUNT(*) AS Rows FROM parking_tickets
UNION ALL
SELECT 10 AS Position, 'Street_Code1' AS Column_Name, COUNT(*) FILTER (WHERE Street_Code1 IS NULL) AS Nulls, COUNT(*) AS Rows FROM parking_tickets
UNION ALL
SELECT 11 AS Position, 'Vehicle_Expiration_Date' AS Column_Name, COUNT(*) FILTER (WHERE Vehicle_Expiration_Date IS NULL) AS Nulls, COUNT(*) AS Rows FROM parking_tickets
UNION ALL
SELECT 12 AS Position, 'Violation_Precinct' AS Column_Name, COUNT(*) FILTER (WHERE Violation_Precinct IS NULL) AS Nulls, COUNT(*) AS Rows FROM parking_tickets
UNION ALL
SELECT 13 AS Position, 'Violation_Time' AS Column_Name, COUNT(*) FILTER (WHERE Violation_Time IS NULL) AS Nulls, COUNT(*) AS Rows FROM parking_tickets
UNION ALL
SELECT 14 AS Position, 'Street_Name' AS Column_Name, COUNT(*) FILTER (WHERE Street_Name IS NULL) AS Nulls, COUNT(*) AS Rows FROM parking_tickets
UNION ALL
SELECT 15 AS Position, 'Vehicle_Color' AS Column_Name, COUNT(*) FILTER (WHERE Vehicle_Color IS NULL) AS Nulls, COUNT(*) AS Rows FROM parking_tickets
UNION ALL
SELECT 16 AS Position, 'Vehicle_Year' AS Column_Name, COUNT(*) FILTER (WHERE Vehicle_Year IS NULL) AS Nulls, COUNT(*) AS Rows FROM parking_tickets
