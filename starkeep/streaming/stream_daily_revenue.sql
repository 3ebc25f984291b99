SELECT order_date::DATE AS order_day, sales_person, count(*) AS order_count,
       sum(subtotal + tax_amt + freight) AS total_due
FROM $keyed_orders LEFT JOIN customer_history ON surrogate_key = customer_sk
GROUP BY ALL
