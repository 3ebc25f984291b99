SELECT product_id, product_model_id, list_price AS old_list_price,
       if(repriced, round(list_price * 1.05, 4), list_price)::DECIMAL(19, 4) AS list_price, repriced
FROM (
    SELECT *, product_model_id IS NOT NULL
              AND bool_or(sell_end_date IS NULL AND list_price < 1.5 * standard_cost)
                  OVER (PARTITION BY product_model_id) AS repriced
    FROM src_product
)
