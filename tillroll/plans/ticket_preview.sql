-- query: preview_tickets
SELECT * FROM parking_tickets
ORDER BY Summons_Number NULLS LAST, Plate_ID NULLS LAST, Registration_State NULLS LAST, Plate_Type NULLS LAST,
         Issue_Date NULLS LAST, Violation_Code NULLS LAST, Vehicle_Body_Type NULLS LAST, Vehicle_Make NULLS LAST,
         Issuing_Agency NULLS LAST, Street_Code1 NULLS LAST, Vehicle_Expiration_Date NULLS LAST,
         Violation_Precinct NULLS LAST, Violation_Time NULLS LAST, Street_Name NULLS LAST,
         Vehicle_Color NULLS LAST, Vehicle_Year NULLS LAST
LIMIT 20
