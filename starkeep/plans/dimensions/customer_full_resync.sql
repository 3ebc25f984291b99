-- New surrogate keys are left null.
WITH differing AS (
    SELECT * FROM $loadable_customers
    EXCEPT
    SELECT * EXCLUDE (surrogate_key, row_effective_date, row_expiration_date, row_current_flag)
    FROM customer_history WHERE row_current_flag
    QUALIFY surrogate_key = max(surrogate_key) OVER (PARTITION BY customer_id)
), marked AS (
    SELECT *, row_current_flag
              AND (customer_id IN (SELECT customer_id FROM differing)
                   OR customer_id NOT IN (SELECT customer_id FROM src_customer)) AS ends
    FROM customer_history
)
SELECT * EXCLUDE (ends)
         REPLACE (if(ends, TIMESTAMP '2024-11-04', row_expiration_date) AS row_expiration_date,
                  row_current_flag AND NOT ends AS row_current_flag)
FROM marked
UNION ALL
SELECT NULL, *, TIMESTAMP '2024-11-04', TIMESTAMP '9999-12-31', true FROM differing
