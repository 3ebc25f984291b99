SELECT h.* REPLACE (
           o.sell_start_date AS sell_start_date, l.sell_end_date AS sell_end_date,
           l.discontinued_date AS discontinued_date, l.product_model AS product_model,
           l.product_model_description AS product_model_description,
           l.product_subcategory AS product_subcategory, l.product_category AS product_category,
           nullif(h.row_expiration_date, TIMESTAMP '9999-12-31') AS row_expiration_date),
       l.deleted AS row_deleted_flag
FROM product_history h
JOIN $latest_products l ON l.product_id = h.product_id
JOIN $original_products o ON o.product_id = h.product_id
