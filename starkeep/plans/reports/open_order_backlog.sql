WITH stays AS (
    SELECT order_date::DATE AS entered, subtotal,
           if(order_status = 5, greatest(ship_date, order_date)::DATE, NULL) AS gone
    FROM (SELECT DISTINCT * FROM order_header)
    WHERE order_status IN (1, 2, 3) OR (order_status = 5 AND ship_date IS NOT NULL)
), calendar AS (
    SELECT unnest(generate_series(min(entered), max(coalesce(gone, entered)), INTERVAL 1 DAY))::DATE
               AS calendar_day
    FROM stays
)
SELECT calendar_day, count(*) FILTER (entered = calendar_day) AS orders_placed,
       count(*) FILTER (gone = calendar_day) AS orders_shipped,
       count(*) FILTER (gone IS NULL OR gone > calendar_day) AS open_orders,
       sum(if(gone <= calendar_day, 0, subtotal)) AS open_subtotal
FROM calendar JOIN stays ON entered <= calendar_day
GROUP BY calendar_day
