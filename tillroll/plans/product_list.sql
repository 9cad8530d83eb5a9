-- query: scan_with_header_roundtrip
SELECT * FROM product_catalog
