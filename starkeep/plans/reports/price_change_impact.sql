WITH changes AS (
    SELECT surrogate_key, product_id, row_effective_date AS changed_at,
           lag(list_price) OVER (
               PARTITION BY product_id ORDER BY row_effective_date, surrogate_key) AS old_price,
           list_price AS new_price
    FROM product_history QUALIFY old_price <> new_price
)
SELECT surrogate_key, c.product_id, changed_at, old_price, new_price,
       coalesce(sum(order_qty) FILTER (order_date < changed_at), 0)::BIGINT AS units_before,
       coalesce(sum(order_qty) FILTER (order_date >= changed_at), 0)::BIGINT AS units_after
FROM changes c
LEFT JOIN $shipped_lines l ON l.product_id = c.product_id
    AND order_date >= changed_at - INTERVAL 28 DAY AND order_date < changed_at + INTERVAL 28 DAY
GROUP BY ALL
