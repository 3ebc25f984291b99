WITH yearly AS (
    SELECT year(order_date)::INT AS order_year, product_category, product_subcategory, product_id,
           product_name, sum(line_total) AS revenue
    FROM $categorized_lines GROUP BY ALL
)
SELECT order_year, product_category, product_subcategory,
       row_number() OVER (g ORDER BY revenue DESC, product_id)::INT AS revenue_rank,
       product_id, product_name, revenue,
       revenue::DOUBLE / nullif(sum(revenue) OVER g, 0) AS revenue_share
FROM yearly
WINDOW g AS (PARTITION BY order_year, product_category, product_subcategory)
QUALIFY revenue_rank <= 5
