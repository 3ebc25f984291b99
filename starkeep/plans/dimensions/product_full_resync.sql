-- New surrogate keys are left null.
WITH differing AS (
    SELECT * FROM $loadable_products
    EXCEPT
    SELECT * EXCLUDE (surrogate_key, row_effective_date, row_expiration_date, row_current_flag)
    FROM product_history WHERE row_current_flag
    QUALIFY surrogate_key = max(surrogate_key) OVER (PARTITION BY product_id)
), marked AS (
    SELECT *, row_current_flag
              AND (product_id IN (SELECT product_id FROM differing)
                   OR product_id NOT IN (SELECT product_id FROM src_product)) AS ends
    FROM product_history
)
SELECT * EXCLUDE (ends)
         REPLACE (if(ends, TIMESTAMP '2024-11-04', row_expiration_date) AS row_expiration_date,
                  row_current_flag AND NOT ends AS row_current_flag)
FROM marked
UNION ALL
SELECT NULL, *, TIMESTAMP '2024-11-04', TIMESTAMP '9999-12-31', true FROM differing
