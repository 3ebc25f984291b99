WITH stored (dimension_name, entity_id, cells) AS (
    SELECT 'customer', customer_id, arg_max(to_json(h), surrogate_key)
    FROM customer_history h WHERE row_current_flag GROUP BY ALL
    UNION ALL
    SELECT 'product', product_id, arg_max(to_json(h), surrogate_key)
    FROM product_history h WHERE row_current_flag GROUP BY ALL
), loadable (dimension_name, entity_id, cells) AS (
    SELECT 'customer', customer_id, to_json(e) FROM $loadable_customers e
    UNION ALL
    SELECT 'product', product_id, to_json(e) FROM $loadable_products e
), explained (dimension_name, entity_id) AS (
    SELECT 'customer', ct_key FROM $customer_change_extract
    UNION ALL
    SELECT 'product', ct_key FROM $product_change_extract
    UNION ALL
    SELECT 'customer', customer_id
    FROM src_customer ANTI JOIN $loadable_customers USING (customer_id)
    UNION ALL
    SELECT 'product', product_id FROM src_product ANTI JOIN $loadable_products USING (product_id)
)
SELECT dimension_name, entity_id,
       CASE WHEN s.cells IS NULL THEN 'I' WHEN l.cells IS NULL THEN 'D' ELSE 'U' END
           AS change_operation,
       if(change_operation = 'U', list_sort([
           name FOR name IN json_keys(l.cells)
           IF (l.cells ->> name) IS DISTINCT FROM (s.cells ->> name)]), NULL) AS changed_columns
FROM stored s
FULL JOIN loadable l USING (dimension_name, entity_id)
ANTI JOIN explained USING (dimension_name, entity_id)
WHERE changed_columns IS DISTINCT FROM []
