WITH counted AS (
    SELECT sales_order_id, order_status, count(sales_order_detail_id) AS line_count,
           (order_status IN (1, 2, 3) AND order_date < TIMESTAMP '2024-10-01') IS TRUE AS stale
    FROM (SELECT DISTINCT * FROM order_header) FULL JOIN order_detail USING (sales_order_id)
    GROUP BY ALL
)
SELECT sales_order_id, if(stale, 6, order_status)::SMALLINT AS order_status, stale AS cancelled_now,
       if(stale, line_count, 0) AS lines_deleted, if(stale, 0, line_count) AS lines_left
FROM counted
