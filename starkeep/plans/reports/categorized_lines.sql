-- The shipped lines with the labels of their product's latest version.
SELECT l.*, product_category, product_subcategory, product_name
FROM $shipped_lines l JOIN $latest_products p ON p.product_id = l.product_id
