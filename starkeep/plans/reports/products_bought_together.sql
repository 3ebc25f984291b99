WITH entries AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS order_count
    FROM (SELECT DISTINCT sales_order_id, product_id FROM $shipped_lines)
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
       a.order_count AS orders_a, b.order_count AS orders_b, pair_orders / orders_a AS confidence,
       pair_orders * (SELECT count(DISTINCT sales_order_id) FROM entries) / (orders_a * orders_b)
           AS lift
FROM entries a JOIN entries b ON a.sales_order_id = b.sales_order_id AND a.product_id < b.product_id
GROUP BY product_a, product_b, orders_a, orders_b
HAVING pair_orders >= 3
