SELECT * FROM product_history
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY row_effective_date, surrogate_key) = 1
