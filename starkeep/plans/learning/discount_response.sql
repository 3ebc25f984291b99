SELECT product_category, product_subcategory, count(*) AS line_count,
       if(count(DISTINCT x) > 1, regr_intercept(y, x), NULL) AS intercept,
       if(count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS slope,
       if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, regr_r2(y, x), NULL) AS r_squared
FROM (
    SELECT *, unit_price_discount::DOUBLE AS x, ln(order_qty) AS y
    FROM $categorized_lines WHERE order_qty > 0
)
GROUP BY ALL
