WITH headers AS (SELECT DISTINCT * FROM order_header), dangling (reference_name, missing_id) AS (
    SELECT 'order_detail.sales_order_id', sales_order_id
    FROM order_detail ANTI JOIN headers USING (sales_order_id)
    UNION ALL
    SELECT 'order_detail.product_id', product_id
    FROM order_detail ANTI JOIN src_product USING (product_id)
    UNION ALL
    SELECT 'order_header.customer_id', customer_id
    FROM headers ANTI JOIN src_customer USING (customer_id)
    UNION ALL
    SELECT 'src_address.customer_id', customer_id
    FROM src_address ANTI JOIN src_customer USING (customer_id)
    UNION ALL
    SELECT 'order_header.ship_to_address_id', ship_to_address_id
    FROM headers ANTI JOIN src_address ON address_id = ship_to_address_id
    UNION ALL
    SELECT 'order_header.bill_to_address_id', bill_to_address_id
    FROM headers ANTI JOIN src_address ON address_id = bill_to_address_id
    UNION ALL
    SELECT 'src_product.product_category_id', product_category_id
    FROM src_product ANTI JOIN src_category USING (product_category_id)
    UNION ALL
    SELECT 'src_category.parent_category_id', c.parent_category_id
    FROM src_category c ANTI JOIN src_category p ON p.product_category_id = c.parent_category_id
    UNION ALL
    SELECT 'src_product.product_model_id', product_model_id
    FROM src_product ANTI JOIN src_model USING (product_model_id)
)
SELECT reference_name, missing_id, count(*) AS row_count
FROM dangling WHERE missing_id IS NOT NULL GROUP BY ALL
