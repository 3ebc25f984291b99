WITH described AS (
    SELECT *, (product_name, product_number, color, standard_cost, list_price, product_size, weight)
                  AS historical
    FROM product_history
), marked AS (
    SELECT *, lag(row_expiration_date) OVER w IS DISTINCT FROM row_effective_date
              OR lag(historical) OVER w IS DISTINCT FROM historical AS starts
    FROM described WINDOW w AS (PARTITION BY product_id ORDER BY row_effective_date, surrogate_key)
), numbered AS (
    SELECT *, sum(starts::INT) OVER (
        PARTITION BY product_id ORDER BY row_effective_date, surrogate_key) AS stretch
    FROM marked
)
SELECT surrogate_key, product_id, first_value(surrogate_key) OVER m AS merged_surrogate_key,
       first_value(row_effective_date) OVER m AS merged_effective_date,
       nullif(last_value(row_expiration_date) OVER m, TIMESTAMP '9999-12-31')
           AS merged_expiration_date,
       count(*) OVER m AS merged_versions
FROM numbered
WINDOW m AS (PARTITION BY product_id, stretch ORDER BY row_effective_date, surrogate_key
             ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
