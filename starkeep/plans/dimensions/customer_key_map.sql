SELECT customer_id, address_id FROM src_customer LEFT JOIN $main_offices USING (customer_id)
