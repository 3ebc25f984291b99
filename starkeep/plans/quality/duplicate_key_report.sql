WITH counted (check_name, key_id, run_version, row_count, distinct_rows) AS (
    SELECT 'order', sales_order_id, 0, count(*), count(DISTINCT t) FROM order_header t GROUP BY ALL
    UNION ALL
    SELECT 'staged_product', ct_key, ct_current_version, count(*), count(DISTINCT t)
    FROM product_extract t GROUP BY ALL
    UNION ALL
    SELECT 'main_office', customer_id, 0, count(*), count(DISTINCT t)
    FROM $main_offices t GROUP BY ALL
    UNION ALL
    SELECT 'english_description', product_model_id, 0, count(*), count(DISTINCT t)
    FROM $english_descriptions t GROUP BY ALL
    UNION ALL
    SELECT 'current_customer', customer_id, 0, count(*), count(DISTINCT t)
    FROM customer_history t WHERE row_current_flag GROUP BY ALL
    UNION ALL
    SELECT 'current_product', product_id, 0, count(*), count(DISTINCT t)
    FROM product_history t WHERE row_current_flag GROUP BY ALL
)
SELECT * FROM counted WHERE key_id IS NOT NULL AND row_count > 1
