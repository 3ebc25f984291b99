SELECT DISTINCT *, date_trunc('month', order_date)::DATE AS order_month
FROM order_header WHERE order_status = 5
