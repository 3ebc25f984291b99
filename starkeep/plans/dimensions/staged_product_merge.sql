-- New surrogate keys are left null.
WITH changes AS (
    SELECT *, if(ct_operation = 'I', ct_insertion_time, ct_last_mod_time) AS changed_at
    FROM (SELECT DISTINCT * FROM product_extract)
    QUALIFY count(*) OVER (PARTITION BY ct_current_version, ct_key) = 1
        AND changed_at IS NOT NULL
        AND (ct_operation = 'D' OR ct_operation IN ('I', 'U')
             AND product_id IS NOT NULL AND product_name IS NOT NULL
             AND product_number IS NOT NULL AND standard_cost IS NOT NULL
             AND list_price IS NOT NULL AND sell_start_date IS NOT NULL
             AND product_model IS NOT NULL AND product_model_description IS NOT NULL
             AND product_subcategory IS NOT NULL AND product_category IS NOT NULL)
), versions AS (
    SELECT *, NULL::BIGINT AS run FROM product_history
    UNION ALL
    SELECT NULL, ct_key, product_name[:50], product_number[:25], color[:15], standard_cost,
           list_price, product_size[:5], weight, sell_start_date, sell_end_date, discontinued_date,
           product_model[:50], product_model_description[:400], product_subcategory[:50],
           product_category[:50], changed_at, TIMESTAMP '9999-12-31', true, ct_current_version
    FROM changes WHERE ct_operation <> 'D'
), closed AS (
    SELECT v.*, (SELECT arg_min(changed_at, ct_current_version) FROM changes
                 WHERE ct_key = v.product_id AND ct_operation <> 'I' AND v.row_current_flag
                   AND (v.run IS NULL OR ct_current_version > v.run)) AS closed_at
    FROM versions v
)
SELECT * EXCLUDE (run, closed_at)
         REPLACE (coalesce(closed_at, row_expiration_date) AS row_expiration_date,
                  row_current_flag AND closed_at IS NULL AS row_current_flag)
FROM closed
