WITH synced AS $customer_incremental_load, both_keys AS (
    SELECT o.*, (SELECT max(surrogate_key) FROM synced h
                 WHERE h.customer_id = o.customer_id
                   AND o.order_date BETWEEN row_effective_date AND row_expiration_date) AS new_sk
    FROM $keyed_orders o
)
SELECT sales_order_id, k.customer_id, order_date, customer_sk AS old_customer_sk,
       o.sales_person AS old_sales_person, n.row_effective_date AS new_effective_date,
       n.sales_person AS new_sales_person
FROM both_keys k
LEFT JOIN customer_history o ON o.surrogate_key = customer_sk
LEFT JOIN synced n ON n.surrogate_key = new_sk
WHERE customer_sk IS DISTINCT FROM new_sk
