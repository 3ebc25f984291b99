WITH monthly AS (
    SELECT online_order_flag, order_month, count(DISTINCT sales_order_id) AS order_count,
           sum(line_total) AS revenue
    FROM $shipped_lines GROUP BY ALL
)
SELECT m.*,
       sum(m.revenue) OVER (PARTITION BY m.online_order_flag, year(m.order_month)
                            ORDER BY m.order_month) AS revenue_year_to_date,
       b.revenue AS revenue_year_before, m.revenue::DOUBLE / nullif(b.revenue, 0) AS growth_ratio
FROM monthly m
LEFT JOIN monthly b
    ON b.online_order_flag = m.online_order_flag AND b.order_month + INTERVAL 1 YEAR = m.order_month
