WITH versions AS (
    SELECT 'customer' AS dimension_name, surrogate_key, customer_id AS entity_id,
           row_effective_date AS begins, row_expiration_date AS ends, row_current_flag AS flagged
    FROM customer_history
    UNION ALL
    SELECT 'product', surrogate_key, product_id, row_effective_date, row_expiration_date,
           row_current_flag
    FROM product_history
), placed AS (
    SELECT *, count(*) FILTER (flagged) OVER (PARTITION BY dimension_name, entity_id) AS flags,
           max(ends) OVER (PARTITION BY dimension_name, entity_id ORDER BY begins, surrogate_key
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
    FROM versions
), findings AS (
    SELECT dimension_name, surrogate_key, unnest([
        if(ends < begins, 'inverted', NULL),
        if(begins < reached, 'overlap', NULL),
        if(begins > reached, 'gap', NULL),
        if(flagged AND flags > 1, 'several_current', NULL),
        if(flagged <> (ends = TIMESTAMP '9999-12-31'), 'flag_mismatch', NULL)]) AS finding,
        entity_id
    FROM placed
)
SELECT * FROM findings WHERE finding IS NOT NULL
