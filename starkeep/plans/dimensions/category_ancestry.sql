WITH RECURSIVE walk AS (
    SELECT product_category_id, product_category_id AS ancestor_id, category_name AS ancestor_name,
           0 AS distance, parent_category_id AS next_id, [product_category_id] AS visited
    FROM src_category
    UNION ALL
    SELECT w.product_category_id, next_id, category_name, distance + 1, parent_category_id,
           list_append(visited, next_id)
    FROM walk w JOIN src_category c ON c.product_category_id = next_id
    WHERE NOT list_contains(visited, next_id)
)
SELECT product_category_id, ancestor_id, ancestor_name, distance,
       arg_max(CASE WHEN next_id IS NULL THEN 'root'
                    WHEN list_contains(visited, next_id) THEN 'cycle'
                    ELSE 'missing_parent' END, distance)
           OVER (PARTITION BY product_category_id) AS chain_end
FROM walk
