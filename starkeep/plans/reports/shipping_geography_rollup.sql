SELECT CASE WHEN country_region IS NULL THEN 'total' WHEN state_province IS NULL THEN 'country'
            WHEN city IS NULL THEN 'state' ELSE 'city' END AS geo_level,
       country_region, state_province, city, count(DISTINCT sales_order_id) AS order_count,
       count(DISTINCT l.customer_id) AS customer_count, sum(order_qty)::BIGINT AS units,
       sum(line_total) AS revenue
FROM $shipped_lines l JOIN src_address ON address_id = ship_to_address_id
GROUP BY ROLLUP (country_region, state_province, city)
HAVING count(*) > 0
