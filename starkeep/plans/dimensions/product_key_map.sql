SELECT product_id, m.product_model_id, product_description_id,
       c.product_category_id AS subcategory_id, parent_category_id
FROM src_product p
LEFT JOIN src_model m ON m.product_model_id = p.product_model_id
LEFT JOIN $english_descriptions d ON d.product_model_id = m.product_model_id
LEFT JOIN src_category c ON c.product_category_id = p.product_category_id
