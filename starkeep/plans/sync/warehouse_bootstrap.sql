WITH customers AS (
    SELECT customer_id FROM $loadable_customers SEMI JOIN order_header USING (customer_id)
), first_customers AS (
    SELECT customer_id AS surrogate_key, customer_id, TIMESTAMP '1900-01-01' AS row_effective_date,
           TIMESTAMP '9999-12-31' AS row_expiration_date
    FROM customers
), first_products AS (
    SELECT product_id AS surrogate_key, product_id, sell_start_date AS row_effective_date,
           TIMESTAMP '9999-12-31' AS row_expiration_date
    FROM $loadable_products
), repaired AS (
    SELECT h.* REPLACE (r.subtotal AS subtotal)
    FROM order_header h JOIN $repair_order_subtotals r ON r.sales_order_id = h.sales_order_id
), facts AS (
    -- These three names hide the stored tables from the statement of the facts.
    WITH order_header AS (FROM repaired),
         customer_history AS (FROM first_customers),
         product_history AS (FROM first_products)
    SELECT * FROM $sales_facts
)
SELECT (SELECT count(*) FROM first_customers) AS customer_history_rows,
       (SELECT count(*) FROM first_products) AS product_history_rows,
       count(*) AS fact_rows, count(DISTINCT sales_order_id) AS fact_orders,
       coalesce(sum(line_total_due), 0) AS total_due, 3::BIGINT AS run_log_rows
FROM facts
