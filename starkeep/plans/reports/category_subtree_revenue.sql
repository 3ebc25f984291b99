WITH sales AS (SELECT * FROM $shipped_lines JOIN src_product USING (product_id))
SELECT ancestor_id AS product_category_id, ancestor_name AS category_name,
       count(DISTINCT a.product_category_id) AS subtree_categories,
       coalesce(sum(line_total) FILTER (distance = 0), 0) AS own_revenue,
       coalesce(sum(line_total), 0) AS subtree_revenue,
       count(DISTINCT sales_order_id) AS subtree_orders
FROM $category_ancestry a LEFT JOIN sales s ON s.product_category_id = a.product_category_id
GROUP BY ancestor_id, ancestor_name
