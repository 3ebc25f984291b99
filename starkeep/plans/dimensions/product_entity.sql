SELECT p.* EXCLUDE (product_category_id, product_model_id, photo_file),
       m.model_name AS product_model,
       if(m.model_name IS NULL, NULL, coalesce(d.description_text, 'Not Available'))
           AS product_model_description,
       if(parent.category_name IS NULL, NULL, own.category_name) AS product_subcategory,
       parent.category_name AS product_category
FROM src_product p
LEFT JOIN src_model m ON m.product_model_id = p.product_model_id
LEFT JOIN $english_descriptions d ON d.product_model_id = m.product_model_id
LEFT JOIN src_category own ON own.product_category_id = p.product_category_id
LEFT JOIN src_category parent ON parent.product_category_id = own.parent_category_id
