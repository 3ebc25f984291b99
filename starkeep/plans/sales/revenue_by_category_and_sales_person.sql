SELECT product_category, sales_person, count(DISTINCT sales_order_id) AS order_count,
       count(*) AS line_count, sum(order_qty)::BIGINT AS units, sum(line_total) AS revenue,
       sum(allocated_tax_amt) AS tax, sum(allocated_freight) AS freight,
       sum(line_total_due) AS total_due
FROM $sales_facts f
JOIN customer_history c ON c.surrogate_key = customer_sk
JOIN $latest_products USING (product_id)
GROUP BY ALL
