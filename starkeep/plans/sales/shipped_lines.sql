SELECT * FROM order_detail JOIN $shipped_orders USING (sales_order_id)
