SELECT 'customer' AS dimension_name, l.customer_id AS entity_id, l.address_id AS linked_id,
       if(a.address_id IS NULL, 'deleted', 'retyped') AS finding,
       (SELECT max(change_version) FROM $pending_log g
        WHERE source_table = 'customer_address' AND g.customer_id = l.customer_id
          AND g.address_id = l.address_id) AS last_version,
       (SELECT count(*) FROM src_address o
        WHERE o.customer_id = l.customer_id
          AND lower(rtrim(o.address_type, ' ')) = 'main office') AS links_left,
       l.customer_id NOT IN (SELECT ct_key FROM $customer_change_extract) AS missed_by_sync
FROM (SELECT DISTINCT customer_id, address_id FROM synced_address_link
      WHERE lower(rtrim(address_type, ' ')) = 'main office') l
JOIN src_customer c ON c.customer_id = l.customer_id
LEFT JOIN src_address a ON a.customer_id = l.customer_id AND a.address_id = l.address_id
WHERE lower(rtrim(a.address_type, ' ')) IS DISTINCT FROM 'main office'
UNION ALL
SELECT 'product', p.product_id, l.product_description_id,
       if(d.product_description_id IS NULL, 'deleted', 'retyped'),
       (SELECT max(change_version) FROM $pending_log g
        WHERE source_table = 'model_description' AND g.product_model_id = l.product_model_id
          AND g.product_description_id = l.product_description_id),
       (SELECT count(*) FROM src_description o
        WHERE o.product_model_id = l.product_model_id AND lower(rtrim(o.culture, ' ')) = 'en'),
       p.product_id NOT IN (SELECT ct_key FROM $product_change_extract)
FROM (SELECT DISTINCT product_model_id, product_description_id FROM synced_description_link
      WHERE lower(rtrim(culture, ' ')) = 'en') l
JOIN src_product p ON p.product_model_id = l.product_model_id
LEFT JOIN src_description d ON d.product_model_id = l.product_model_id
    AND d.product_description_id = l.product_description_id
WHERE lower(rtrim(d.culture, ' ')) IS DISTINCT FROM 'en'
