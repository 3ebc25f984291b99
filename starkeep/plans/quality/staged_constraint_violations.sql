WITH staged AS (SELECT DISTINCT * FROM $overlong_staged_text), broken AS (
    SELECT ct_current_version, ct_key, 'required' AS rule_name, unnest([
        if(product_id IS NULL, 'product_id', NULL),
        if(product_name IS NULL, 'product_name', NULL),
        if(product_number IS NULL, 'product_number', NULL),
        if(standard_cost IS NULL, 'standard_cost', NULL),
        if(list_price IS NULL, 'list_price', NULL),
        if(sell_start_date IS NULL, 'sell_start_date', NULL),
        if(product_model IS NULL, 'product_model', NULL),
        if(product_model_description IS NULL, 'product_model_description', NULL),
        if(product_subcategory IS NULL, 'product_subcategory', NULL),
        if(product_category IS NULL, 'product_category', NULL)]) AS column_name
    FROM staged WHERE ct_operation IN ('I', 'U')
    UNION ALL
    SELECT ct_current_version, ct_key, 'required', 'ct_insertion_time'
    FROM staged WHERE ct_operation = 'I' AND ct_insertion_time IS NULL
    UNION ALL
    SELECT ct_current_version, ct_key, 'required', 'ct_last_mod_time'
    FROM staged WHERE ct_operation IN ('U', 'D') AND ct_last_mod_time IS NULL
    UNION ALL
    SELECT ct_current_version, ct_key, 'length', nullif(name, 'ct_operation')
    FROM (SELECT *, unnest(truncated_columns) AS name FROM staged)
    UNION ALL
    SELECT ct_current_version, ct_key, 'code', 'ct_operation'
    FROM staged WHERE ct_operation NOT IN ('I', 'U', 'D')
)
SELECT ct_current_version, ct_key, column_name, rule_name, count(*) AS row_count
FROM broken WHERE column_name IS NOT NULL GROUP BY ALL
