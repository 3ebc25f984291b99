-- Every staged product row with the names of its columns that are too long.
SELECT *, list_sort(list_distinct([
    if(length(ct_operation) > 1, 'ct_operation', NULL),
    if(length(product_name) > 50, 'product_name', NULL),
    if(length(product_number) > 25, 'product_number', NULL),
    if(length(color) > 15, 'color', NULL),
    if(length(product_size) > 5, 'product_size', NULL),
    if(length(product_model) > 50, 'product_model', NULL),
    if(length(product_model_description) > 400, 'product_model_description', NULL),
    if(length(product_subcategory) > 50, 'product_subcategory', NULL),
    if(length(product_category) > 50, 'product_category', NULL)])) AS truncated_columns
FROM product_extract
