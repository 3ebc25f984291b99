-- Without product_category_id, since new ids may come in any order.
WITH mixed AS (
    SELECT product_category_id FROM src_product JOIN src_category c USING (product_category_id)
    WHERE parent_category_id IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM src_category child WHERE child.parent_category_id = c.product_category_id)
    GROUP BY ALL HAVING min(list_price) < 50 AND max(list_price) >= 50
)
SELECT product_id, product_category_id AS old_category_id,
       category_name || CASE WHEN NOT moved THEN '' WHEN list_price < 50 THEN ' Basic'
                             ELSE ' Premium' END AS category_name,
       parent_category_id, moved
FROM (SELECT *, (product_category_id IN (FROM mixed)) IS TRUE AS moved FROM src_product)
LEFT JOIN src_category USING (product_category_id)
