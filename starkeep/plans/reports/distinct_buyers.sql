-- The exact numbers that the sketches estimate.
SELECT product_category, period, count(DISTINCT customer_id) AS buyers, count(*) AS line_count
FROM (SELECT *, unnest([strftime(order_date, '%Y-%m'), 'all']) AS period FROM $categorized_lines)
GROUP BY ALL
