WITH present AS (
    SELECT moment, h.*
    FROM generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2024-11-01', INTERVAL 1 MONTH)
        AS months (moment)
    JOIN customer_history h ON moment BETWEEN row_effective_date AND row_expiration_date
    QUALIFY surrogate_key = max(surrogate_key) OVER (PARTITION BY moment, customer_id)
)
SELECT moment::DATE AS snapshot_date, p.main_office_country_region, p.sales_person,
       count(*) AS customer_count, count(*) FILTER (deleted) AS since_deleted
FROM present p JOIN $latest_customers USING (customer_id)
GROUP BY ALL
