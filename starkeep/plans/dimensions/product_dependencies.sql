-- Every product with each category, model and description that it depends on.
SELECT product_id, product_model_id, 'category' AS source_table,
       unnest([product_category_id, parent_category_id]) AS changed_id
FROM src_product JOIN src_category USING (product_category_id)
UNION ALL
SELECT product_id, product_model_id, 'model', product_model_id
FROM src_product JOIN src_model USING (product_model_id)
UNION ALL
SELECT product_id, product_model_id, unnest(['description', 'model_description']),
       product_description_id
FROM src_product
JOIN src_model USING (product_model_id)
JOIN $english_descriptions USING (product_model_id)
