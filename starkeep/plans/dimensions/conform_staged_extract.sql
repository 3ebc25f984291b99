SELECT * REPLACE (
           ct_operation[:1] AS ct_operation, product_name[:50] AS product_name,
           product_number[:25] AS product_number, color[:15] AS color,
           product_size[:5] AS product_size, product_model[:50] AS product_model,
           product_model_description[:400] AS product_model_description,
           product_subcategory[:50] AS product_subcategory,
           product_category[:50] AS product_category)
FROM $overlong_staged_text
