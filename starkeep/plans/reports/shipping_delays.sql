-- All delays in hours, sorted, from which the quantiles are estimated.
SELECT upper(trim(ship_method, ' ')) AS method, year(order_date) AS order_year,
       count(*) FILTER (ship_date > due_date) AS late_count,
       list_sort(list((epoch_us(ship_date) - epoch_us(order_date)) / 3600000000)) AS delays
FROM $shipped_orders WHERE ship_date >= order_date
GROUP BY ALL
