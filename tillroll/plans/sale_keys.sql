-- query: project_sale_keys
SELECT Sale_ID, Product_ID FROM sale_landing
