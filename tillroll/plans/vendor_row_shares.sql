-- query: vendor_skew_share
SELECT Vendor_ID, COUNT(*) AS Rows, COUNT(*) / (SELECT COUNT(*) FROM sale_landing)::DOUBLE AS Share
FROM sale_landing GROUP BY Vendor_ID
