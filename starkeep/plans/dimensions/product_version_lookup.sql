SELECT surrogate_key, product_id, product_model, product_subcategory, list_price,
       row_effective_date, row_expiration_date, row_current_flag
FROM $dim_product
WHERE lower(rtrim(product_category, ' ')) = 'garden' AND sell_end_date IS NULL
ORDER BY product_id, row_effective_date, surrogate_key
