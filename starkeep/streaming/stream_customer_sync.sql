WITH hit AS (SELECT ct_key AS customer_id FROM $customer_hits),
renewed AS (SELECT * FROM $loadable_customers SEMI JOIN hit USING (customer_id)),
gone AS (SELECT customer_id FROM hit ANTI JOIN src_customer USING (customer_id))
SELECT * FROM renewed
UNION ALL
SELECT * EXCLUDE (surrogate_key, row_effective_date, row_expiration_date, row_current_flag)
FROM customer_history ANTI JOIN renewed USING (customer_id) ANTI JOIN gone USING (customer_id)
WHERE row_current_flag
