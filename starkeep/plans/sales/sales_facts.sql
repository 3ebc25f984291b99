SELECT sales_order_detail_id, sales_order_id, customer_sk, product_sk, order_date, due_date,
       ship_date, l.customer_id, order_status, online_order_flag,
       sales_order_number[:23] AS sales_order_number,
       purchase_order_number[:25] AS purchase_order_number, account_number[:15] AS account_number,
       ship_method[:50] AS ship_method, credit_card_approval_code[:15] AS credit_card_approval_code,
       allocated_tax_amt, allocated_freight, order_comment,
       address_line1[:60] AS shipping_address_line1, address_line2[:60] AS shipping_address_line2,
       city[:30] AS shipping_city, state_province[:50] AS shipping_state_province,
       country_region[:50] AS shipping_country_region, postal_code[:15] AS shipping_postal_code,
       product_id, order_qty, unit_price, unit_price_discount, charged AS line_total,
       charged + allocated_tax_amt + allocated_freight AS line_total_due
FROM (
    SELECT *,
           round(unit_price * (1 - unit_price_discount) * order_qty, 6)::DECIMAL(38, 6) AS charged
    FROM $keyed_lines WHERE customer_sk IS NOT NULL
    QUALIFY bool_and(product_sk IS NOT NULL) OVER (PARTITION BY sales_order_id)
) l
JOIN $line_shares USING (sales_order_detail_id)
JOIN src_address ON address_id = ship_to_address_id
