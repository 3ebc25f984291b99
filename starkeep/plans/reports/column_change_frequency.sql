WITH customers AS (
    SELECT 'customer' AS dimension_name, customer_id AS entity_id, surrogate_key,
           row_effective_date,
           COLUMNS(* EXCLUDE (customer_id, surrogate_key, row_effective_date, row_expiration_date,
                              row_current_flag))::VARCHAR
    FROM customer_history
), products AS (
    SELECT 'product' AS dimension_name, product_id AS entity_id, surrogate_key, row_effective_date,
           COLUMNS(* EXCLUDE (product_id, surrogate_key, row_effective_date, row_expiration_date,
                              row_current_flag))::VARCHAR
    FROM product_history
), cells AS (
    FROM customers UNPIVOT INCLUDE NULLS (shown FOR column_name IN (
        COLUMNS(* EXCLUDE (dimension_name, entity_id, surrogate_key, row_effective_date))))
    UNION ALL
    FROM products UNPIVOT INCLUDE NULLS (shown FOR column_name IN (
        COLUMNS(* EXCLUDE (dimension_name, entity_id, surrogate_key, row_effective_date))))
), compared AS (
    SELECT *, row_number() OVER w > 1 AND lag(shown) OVER w IS DISTINCT FROM shown AS differs
    FROM cells
    WINDOW w AS (PARTITION BY dimension_name, entity_id, column_name
                 ORDER BY row_effective_date, surrogate_key)
), counted AS (
    SELECT *, sum(differs::INT) OVER (PARTITION BY dimension_name, surrogate_key) AS differences
    FROM compared
)
SELECT dimension_name, column_name, count(*) FILTER (differs) AS change_count,
       count(DISTINCT entity_id) FILTER (differs) AS entity_count,
       count(*) FILTER (differs AND differences = 1) AS sole_change_count
FROM counted GROUP BY ALL
