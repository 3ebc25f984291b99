WITH placed AS (
    SELECT *, min(order_month) OVER (PARTITION BY customer_id) AS cohort_month FROM $shipped_orders
), cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM placed GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, order_month)::INT AS months_since,
       count(DISTINCT customer_id) AS active_customers, count(*) AS order_count,
       sum(subtotal) AS subtotal_sum, cohort_size, active_customers / cohort_size AS retention
FROM placed JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
