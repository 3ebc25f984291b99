WITH base AS (
    SELECT product_id, arg_max(list_price, surrogate_key) AS base_price FROM product_history
    WHERE TIMESTAMP '2024-01-01' BETWEEN row_effective_date AND row_expiration_date GROUP BY ALL
), priced AS (
    SELECT order_month, order_qty, list_price, base_price,
           list_price IS NOT NULL AND base_price IS NOT NULL AS comparable
    FROM $keyed_lines
    LEFT JOIN base USING (product_id)
    LEFT JOIN product_history ON surrogate_key = product_sk
)
SELECT order_month, count(*) FILTER (comparable) AS comparable_lines,
       count(*) FILTER (NOT comparable) AS other_lines,
       sum(if(comparable, order_qty * list_price, 0)) AS current_value,
       sum(if(comparable, order_qty * base_price, 0)) AS constant_value,
       current_value::DOUBLE / nullif(constant_value, 0) AS price_index
FROM priced GROUP BY order_month
