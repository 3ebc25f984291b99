SELECT customer_id,
       (max(max(order_date)::DATE) OVER () - max(order_date)::DATE)::INT AS recency_days,
       count(*) AS order_count, sum(subtotal) AS spend
FROM $shipped_orders GROUP BY customer_id
