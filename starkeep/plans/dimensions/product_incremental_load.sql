-- Which new version gets which new surrogate key is this statement's own choice.
WITH changes AS (
    SELECT ct_key AS product_id, ct_operation,
           coalesce(ct_insertion_time, ct_last_mod_time) AS changed_at
    FROM $product_change_extract
    WHERE ct_operation = 'D' OR ct_key IN (SELECT product_id FROM $loadable_products)
)
SELECT h.* REPLACE (coalesce(changed_at, row_expiration_date) AS row_expiration_date,
                    row_current_flag AND changed_at IS NULL AS row_current_flag)
FROM product_history h
LEFT JOIN changes c ON c.product_id = h.product_id AND row_current_flag AND ct_operation <> 'I'
UNION ALL
SELECT (SELECT coalesce(max(surrogate_key), 0) FROM product_history)
           + row_number() OVER (ORDER BY product_id),
       e.*, changed_at, TIMESTAMP '9999-12-31', true
FROM $loadable_products e JOIN changes USING (product_id)
WHERE ct_operation <> 'D'
