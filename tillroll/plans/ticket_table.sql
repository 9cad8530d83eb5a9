-- query: build_ticket_table
WITH typed AS (
  SELECT * EXCLUDE (Violation_Time) REPLACE (
           CASE WHEN regexp_full_match(Issue_Date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                THEN CAST(try_strptime(Issue_Date, '%m/%d/%Y') AS DATE) END AS Issue_Date),
         CASE WHEN regexp_full_match(Violation_Time, '(0[1-9]|1[0-2])[0-5][0-9][AP]')
              THEN CAST(Violation_Time[1:2] AS INT) % 12 * 60 + CAST(Violation_Time[3:4] AS INT)
                   + CASE WHEN Violation_Time[5] = 'P' THEN 720 ELSE 0 END END AS Violation_Minute
  FROM parking_tickets
)
SELECT Summons_Number,
       CASE WHEN count(DISTINCT Plate_ID) = 1 THEN min(Plate_ID) END AS Plate_ID,
       CASE WHEN count(DISTINCT Registration_State) = 1 THEN min(Registration_State) END AS Registration_State,
       CASE WHEN count(DISTINCT Plate_Type) = 1 THEN min(Plate_Type) END AS Plate_Type,
       CASE WHEN count(DISTINCT Issue_Date) = 1 THEN min(Issue_Date) END AS Issue_Date,
       CASE WHEN count(DISTINCT Violation_Code) = 1 THEN min(Violation_Code) END AS Violation_Code,
       CASE WHEN count(DISTINCT Vehicle_Body_Type) = 1 THEN min(Vehicle_Body_Type) END AS Vehicle_Body_Type,
       CASE WHEN count(DISTINCT Vehicle_Make) = 1 THEN min(Vehicle_Make) END AS Vehicle_Make,
       CASE WHEN count(DISTINCT Issuing_Agency) = 1 THEN min(Issuing_Agency) END AS Issuing_Agency,
       CASE WHEN count(DISTINCT Street_Code1) = 1 THEN min(Street_Code1) END AS Street_Code1,
       CASE WHEN count(DISTINCT Vehicle_Expiration_Date) = 1 THEN min(Vehicle_Expiration_Date) END AS Vehicle_Expiration_Date,
       CASE WHEN count(DISTINCT Violation_Precinct) = 1 THEN min(Violation_Precinct) END AS Violation_Precinct,
       CASE WHEN count(DISTINCT Violation_Minute) = 1 THEN min(Violation_Minute) END AS Violation_Minute,
       CASE WHEN count(DISTINCT Street_Name) = 1 THEN min(Street_Name) END AS Street_Name,
       CASE WHEN count(DISTINCT Vehicle_Color) = 1 THEN min(Vehicle_Color) END AS Vehicle_Color,
       CASE WHEN count(DISTINCT Vehicle_Year) = 1 THEN min(Vehicle_Year) END AS Vehicle_Year,
       count(*) AS Copies,
       CAST(count(DISTINCT Plate_ID) > 1 AS INT)
       + CAST(count(DISTINCT Registration_State) > 1 AS INT)
       + CAST(count(DISTINCT Plate_Type) > 1 AS INT)
       + CAST(count(DISTINCT Issue_Date) > 1 AS INT)
       + CAST(count(DISTINCT Violation_Code) > 1 AS INT)
       + CAST(count(DISTINCT Vehicle_Body_Type) > 1 AS INT)
       + CAST(count(DISTINCT Vehicle_Make) > 1 AS INT)
       + CAST(count(DISTINCT Issuing_Agency) > 1 AS INT)
       + CAST(count(DISTINCT Street_Code1) > 1 AS INT)
       + CAST(count(DISTINCT Vehicle_Expiration_Date) > 1 AS INT)
       + CAST(count(DISTINCT Violation_Precinct) > 1 AS INT)
       + CAST(count(DISTINCT Violation_Minute) > 1 AS INT)
       + CAST(count(DISTINCT Street_Name) > 1 AS INT)
       + CAST(count(DISTINCT Vehicle_Color) > 1 AS INT)
       + CAST(count(DISTINCT Vehicle_Year) > 1 AS INT) AS Conflicts
FROM typed GROUP BY Summons_Number
