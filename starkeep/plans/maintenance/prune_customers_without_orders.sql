WITH idle AS (SELECT customer_id FROM src_customer ANTI JOIN order_header USING (customer_id))
SELECT 'customer' AS table_name, customer_id AS row_id, customer_id, NULL::VARCHAR AS address_type
FROM src_customer ANTI JOIN idle USING (customer_id)
UNION ALL
SELECT 'address', address_id, customer_id, address_type
FROM src_address ANTI JOIN idle USING (customer_id)
UNION ALL
SELECT 'address', address_id, NULL, NULL FROM src_address SEMI JOIN idle USING (customer_id)
