WITH fixed AS (
    SELECT customer_id, main_office_city, main_office_country_region FROM customer_history
    WHERE TIMESTAMP '2024-01-01' BETWEEN row_effective_date AND row_expiration_date
    QUALIFY surrogate_key = max(surrogate_key) OVER (PARTITION BY customer_id)
)
SELECT h.surrogate_key, customer_id,
       first_value(h.sales_person) OVER (
           PARTITION BY customer_id ORDER BY h.row_effective_date, h.surrogate_key) AS sales_person,
       l.email_address, l.phone, h.company_name, f.main_office_city, f.main_office_country_region,
       h.row_effective_date
FROM customer_history h
JOIN $latest_customers l USING (customer_id)
LEFT JOIN fixed f USING (customer_id)
