WITH facts AS $sales_facts, ordered AS (
    SELECT order_month, count(*) AS source_orders,
           sum(subtotal + tax_amt + freight)::DECIMAL(38, 6) AS source_due,
           sum(if(sales_order_id IN (SELECT sales_order_id FROM facts), 0,
                  subtotal + tax_amt + freight))::DECIMAL(38, 6) AS set_aside_due
    FROM $shipped_orders GROUP BY ALL
), loaded AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month,
           count(DISTINCT sales_order_id) AS order_count, count(*) AS row_count,
           sum(line_total_due) AS due
    FROM facts GROUP BY ALL
), counted AS (
    SELECT order_month, count(*) AS line_count FROM $shipped_lines GROUP BY ALL
)
SELECT order_month, source_orders, coalesce(line_count, 0) AS source_lines, source_due,
       coalesce(order_count, 0) AS fact_orders, coalesce(row_count, 0) AS fact_lines,
       coalesce(due, 0) AS fact_due, set_aside_due,
       source_due - set_aside_due - fact_due AS unexplained_due
FROM ordered LEFT JOIN loaded USING (order_month) LEFT JOIN counted USING (order_month)
