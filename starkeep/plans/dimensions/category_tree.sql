SELECT c.product_category_id AS product_subcategory_id, c.category_name AS product_subcategory,
       r.product_category_id, r.category_name AS product_category
FROM src_category c
LEFT JOIN src_category r
    ON r.product_category_id = c.parent_category_id AND r.parent_category_id IS NULL
WHERE c.parent_category_id IS NOT NULL
