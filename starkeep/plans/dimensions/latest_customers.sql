-- Each customer's latest version, with the greatest expiration of all its versions.
SELECT *, max(row_expiration_date) OVER (PARTITION BY customer_id) AS last_expiration,
       last_expiration <> TIMESTAMP '9999-12-31' AS deleted
FROM customer_history
QUALIFY row_number() OVER (PARTITION BY customer_id
                           ORDER BY row_effective_date DESC, surrogate_key DESC) = 1
