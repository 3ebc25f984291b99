WITH counts AS (
    SELECT sales_order_id, count(*) AS line_count, count(*) - count(product_sk) AS uncovered
    FROM $keyed_lines GROUP BY ALL
), reasons AS (
    SELECT sales_order_id, order_date, line_count, uncovered, unnest([
        if(line_count IS NULL, 'no_lines', NULL),
        if(address_id IS NULL, 'no_shipping_address', NULL),
        if(subtotal = 0, 'zero_subtotal', NULL),
        if(customer_sk IS NULL, 'no_customer_version', NULL),
        if(uncovered > 0, 'no_product_version', NULL)]) AS reason
    FROM $keyed_orders
    LEFT JOIN counts USING (sales_order_id)
    LEFT JOIN src_address ON address_id = ship_to_address_id
)
SELECT sales_order_id, reason, order_date,
       if(reason = 'no_product_version', uncovered, coalesce(line_count, 0)) AS affected_lines
FROM reasons WHERE reason IS NOT NULL
