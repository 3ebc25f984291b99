WITH marked_products AS (
    SELECT p.*, r.list_price AS new_price, r.repriced,
           sell_end_date IS NULL AND sell_start_date < TIMESTAMP '2020-01-01' AS ended
    FROM src_product p JOIN $reprice_products r ON r.product_id = p.product_id
),
moved AS (
    SELECT customer_id FROM src_customer WHERE sales_person IN (
        SELECT sales_person FROM src_customer WHERE sales_person IS NOT NULL
        GROUP BY sales_person QUALIFY count(*) = max(count(*)) OVER ())
),
edited_products AS (
    SELECT * EXCLUDE (new_price, repriced, ended) REPLACE (
        new_price AS list_price,
        if(ended, TIMESTAMP '2024-11-04 09:30:00', sell_end_date) AS sell_end_date)
    FROM marked_products
),
edited_customers AS (
    SELECT * REPLACE (
        if(customer_id IN (FROM moved), 'desk@sales.example', sales_person) AS sales_person)
    FROM src_customer
),
edited_models AS (SELECT * REPLACE (replace(model_name, 'Mk', 'Mark') AS model_name) FROM src_model),
extended_log AS (
    FROM change_log
    UNION ALL BY NAME
    SELECT (SELECT greatest(max(change_version), 5000000000) + 1 FROM change_log) AS change_version,
           TIMESTAMP '2024-11-04 14:30:00' AS commit_time, 'U' AS change_operation, *
    FROM (
        SELECT 'product' AS source_table, product_id FROM marked_products WHERE repriced OR ended
        UNION ALL BY NAME SELECT 'customer' AS source_table, customer_id FROM moved
        UNION ALL BY NAME SELECT 'model' AS source_table, product_model_id FROM src_model
        WHERE contains(model_name, 'Mk')
    )
),
synced_customers AS (
    WITH src_customer AS (FROM edited_customers), change_log AS (FROM extended_log)
    FROM $customer_incremental_load
),
synced_products AS (
    WITH src_product AS (FROM edited_products), src_model AS (FROM edited_models),
         change_log AS (FROM extended_log)
    FROM $product_incremental_load
)
SELECT dimension_name, entity_id, sales_person, list_price, sell_end_date, product_model,
       row_effective_date, row_expiration_date, row_current_flag, row_deleted_flag
FROM (
    WITH customer_history AS (FROM synced_customers), product_history AS (FROM synced_products)
    SELECT 'customer' AS dimension_name, customer_id AS entity_id, * FROM $dim_customer
    UNION ALL BY NAME
    SELECT 'product' AS dimension_name, product_id AS entity_id, * FROM $dim_product
)
