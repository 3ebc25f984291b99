SELECT sales_order_id, h.subtotal AS old_subtotal, repaired AS subtotal, tax_amt, freight,
       h.subtotal IS DISTINCT FROM repaired AS changed
FROM (SELECT DISTINCT * FROM order_header) h
LEFT JOIN (
    SELECT sales_order_id, round(sum(line_total), 4)::DECIMAL(19, 4) AS repaired
    FROM order_detail GROUP BY ALL
) USING (sales_order_id)
