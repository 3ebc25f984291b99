-- Each product's latest version, with the greatest expiration of all its versions.
SELECT *, max(row_expiration_date) OVER (PARTITION BY product_id) AS last_expiration,
       last_expiration <> TIMESTAMP '9999-12-31' AS deleted
FROM product_history
QUALIFY row_number() OVER (PARTITION BY product_id
                           ORDER BY row_effective_date DESC, surrogate_key DESC) = 1
