-- query: ticket_distinct_counts
SELECT 1 AS Position, 'Summons_Number' AS Column_Name, COUNT(DISTINCT Summons_Number) AS Distinct_Values FROM parking_tickets
UNION ALL
SELECT 2 AS Position, 'Plate_ID' AS Column_Name, COUNT(DISTINCT Plate_ID) AS Distinct_Values FROM parking_tickets
UNION ALL
SELECT 3 AS Position, 'Registration_State' AS Column_Name, COUNT(DISTINCT Registration_State) AS Distinct_Values FROM parking_tickets
UNION ALL
SELECT 4 AS Position, 'Plate_Type' AS Column_Name, COUNT(DISTINCT Plate_Type) AS Distinct_Values FROM parking_tickets
UNION ALL
SELECT 5 AS Position, 'Issue_Date' AS Column_Name, COUNT(DISTINCT Issue_Date) AS Distinct_Values FROM parking_tickets
UNION ALL
SELECT 6 AS Position, 'Violation_Code' AS Column_Name, COUNT(DISTINCT Violation_Code) AS Distinct_Values FROM parking_tickets
UNION ALL
SELECT 7 AS Position, 'Vehicle_Body_Type' AS Column_Name, COUNT(DISTINCT Vehicle_Body_Type) AS Distinct_Values FROM parking_tickets
UNION ALL
SELECT 8 AS Position, 'Vehicle_Make' AS Column_Name, COUNT(DISTINCT Vehicle_Make) AS Distinct_Values FROM parking_tickets
UNION ALL
SELECT 9 AS Position, 'Issuing_Agency' AS Column_Name, COUNT(DISTINCT Issuing_Agency) AS Distinct_Values FROM parking_tickets
UNION ALL
SELECT 10 AS Position, 'Street_Code1' AS Column_Name, COUNT(DISTINCT Street_Code1) AS Distinct_Values FROM parking_tickets
UNION ALL
SELECT 11 AS Position, 'Vehicle_Expiration_Date' AS Column_Name, COUNT(DISTINCT Vehicle_Expiration_Date) AS Distinct_Values FROM parking_tickets
UNION ALL
SELECT 12 AS Position, 'Violation_Precinct' AS Column_Name, COUNT(DISTINCT Violation_Precinct) AS Distinct_Values FROM parking_tickets
UNION ALL
SELECT 13 AS Position, 'Violation_Time' AS Column_Name, COUNT(DISTINCT Violation_Time) AS Distinct_Values FROM parking_tickets
UNION ALL
SELECT 14 AS Position, 'Street_Name' AS Column_Name, COUNT(DISTINCT Street_Name) AS Distinct_Values FROM parking_tickets
UNION ALL
SELECT 15 AS Position, 'Vehicle_Color' AS Column_Name, COUNT(DISTINCT Vehicle_Color) AS Distinct_Values FROM parking_tickets
UNION ALL
SELECT 16 AS Position, 'Vehicle_Year' AS Column_Name, COUNT(DISTINCT Vehicle_Year) AS Distinct_Values FROM parking_tickets
