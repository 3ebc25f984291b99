SELECT order_month, n.product_category, n.product_subcategory, sum(order_qty)::BIGINT AS units,
       sum(line_total) AS revenue, sum(order_qty * h.standard_cost)::DECIMAL(38, 6) AS cost,
       sum(order_qty * h.list_price)::DECIMAL(38, 6) AS list_value, revenue - cost AS margin,
       revenue::DOUBLE / nullif(list_value, 0) AS price_realisation
FROM $keyed_lines l
JOIN product_history h ON h.surrogate_key = product_sk
JOIN $latest_products n ON n.product_id = l.product_id
GROUP BY order_month, n.product_category, n.product_subcategory
