-- query: backfill_null_values
SELECT s.Sale_ID, s.Batch_Date, s.Quantity_Sold AS New_Qty, h.Quantity_Sold AS Old_Qty,
       COALESCE(s.Quantity_Sold, h.Quantity_Sold) AS Qty,
       s.Vendor_ID AS New_Vendor, h.Vendor_ID AS Old_Vendor, COALESCE(s.Vendor_ID, h.Vendor_ID) AS Vendor
FROM sale_landing s JOIN opening_hold h ON s.Sale_ID = h.Sale_ID
