-- query: scan_headerless_roundtrip
SELECT * FROM vendor_master
