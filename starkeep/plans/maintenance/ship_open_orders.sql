SELECT sales_order_id, if(updated, 5, order_status)::SMALLINT AS order_status, order_date,
       if(updated, TIMESTAMP '2024-11-04 09:30:00', ship_date) AS ship_date,
       if(updated, TIMESTAMP '2024-11-11 09:30:00', due_date) AS due_date, updated
FROM (SELECT DISTINCT *, order_status = 1 AS updated FROM order_header)
