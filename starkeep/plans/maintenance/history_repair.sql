WITH versions AS (
    SELECT 'customer' AS dimension_name, surrogate_key, customer_id AS entity_id,
           row_effective_date AS begins, row_expiration_date AS ends, row_current_flag AS flag
    FROM customer_history
    UNION ALL
    SELECT 'product', surrogate_key, product_id, row_effective_date, row_expiration_date,
           row_current_flag
    FROM product_history
),
winners AS (
    FROM versions WHERE begins <= ends
    QUALIFY surrogate_key = max(surrogate_key) OVER (PARTITION BY dimension_name, entity_id, begins)
),
kept AS (
    SELECT *, lag(begins) OVER entity AS previous_begins, lead(begins) OVER entity AS next_begins,
           least(ends, next_begins) AS new_end, new_end = TIMESTAMP '9999-12-31' AS new_flag
    FROM winners WINDOW entity AS (PARTITION BY dimension_name, entity_id ORDER BY begins)
)
SELECT v.dimension_name, v.surrogate_key, v.entity_id,
       CASE WHEN v.ends < v.begins THEN 'inverted'
            WHEN v.surrogate_key <> k.surrogate_key THEN 'duplicate'
            WHEN v.ends = new_end AND v.flag = new_flag THEN 'unchanged'
            ELSE 'mended' END AS outcome,
       k.surrogate_key AS repaired_surrogate_key, k.begins AS repaired_effective_date,
       nullif(new_end, TIMESTAMP '9999-12-31') AS repaired_expiration_date,
       new_flag AS repaired_current_flag
FROM versions v
LEFT JOIN kept k ON k.dimension_name = v.dimension_name AND k.entity_id = v.entity_id
    AND (k.begins <= v.begins OR previous_begins IS NULL)
    AND (v.begins < next_begins OR next_begins IS NULL)
