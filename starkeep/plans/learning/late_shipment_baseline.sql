-- The scored orders with the smoothed share of late training orders of their shipping method.
WITH orders AS (
    SELECT *, ship_date > due_date AS is_late, order_date < TIMESTAMP '2024-07-01' AS trains
    FROM $shipped_orders WHERE ship_date IS NOT NULL
)
SELECT sales_order_id, is_late,
       (count(*) FILTER (trains AND is_late) OVER m + 1) / (count(*) FILTER (trains) OVER m + 2)
           AS late_probability
FROM orders WINDOW m AS (PARTITION BY ship_method) QUALIFY NOT trains
