WITH limits AS (
    SELECT product_id, 'before_start' AS finding, sell_start_date AS limit_date
    FROM $original_products
    UNION ALL
    SELECT product_id, unnest(['after_end', 'after_discontinued', 'after_delete']),
           unnest([sell_end_date, discontinued_date, last_expiration])
    FROM $latest_products
)
SELECT sales_order_detail_id, finding, product_id, order_date, limit_date, line_total
FROM $shipped_lines JOIN limits USING (product_id)
WHERE if(finding = 'before_start', order_date < limit_date, order_date > limit_date)
