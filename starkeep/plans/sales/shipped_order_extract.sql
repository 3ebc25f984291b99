SELECT sales_order_id, order_date, due_date, ship_date, o.customer_id, order_status,
       online_order_flag, sales_order_number, purchase_order_number, account_number, ship_method,
       credit_card_approval_code, tax_amt, freight, subtotal, order_comment,
       address_line1 AS shipping_address_line1, address_line2 AS shipping_address_line2,
       city AS shipping_city, state_province AS shipping_state_province,
       country_region AS shipping_country_region, postal_code AS shipping_postal_code,
       count(line_total) AS line_count, sum(line_total) AS line_total_sum
FROM $shipped_orders o
LEFT JOIN order_detail USING (sales_order_id)
LEFT JOIN src_address ON address_id = ship_to_address_id
GROUP BY ALL
