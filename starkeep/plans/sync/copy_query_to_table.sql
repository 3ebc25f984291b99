SELECT sales_order_id, customer_id, order_date, subtotal
FROM $shipped_orders WHERE order_date >= TIMESTAMP '2024-01-01'
