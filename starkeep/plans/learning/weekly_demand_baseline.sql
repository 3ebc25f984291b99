-- The actual units of the forecast weeks, with the mean of the eight weeks before them.
WITH weeks AS (
    SELECT *, date_diff('day', DATE '2024-09-02', order_date::DATE) AS day_number,
           unnest(range(8))::INT AS ahead
    FROM $categorized_lines
)
SELECT product_category, product_subcategory, DATE '2024-09-02' + 7 * ahead AS week_start,
       sum(if(day_number - 7 * ahead BETWEEN 0 AND 6, order_qty, 0))::BIGINT AS actual_units,
       sum(if(day_number BETWEEN -56 AND -1, order_qty, 0)) / 8 AS forecast_units
FROM weeks
GROUP BY product_category, product_subcategory, ahead
HAVING min(day_number) < 0
