-- query: still_on_hold
SELECT * FROM opening_hold h
WHERE h.Sale_ID IS NULL OR NOT EXISTS (
  SELECT 1 FROM sale_landing l WHERE l.Batch_Date = DATE '2026-01-01' AND l.Sale_ID = h.Sale_ID)
