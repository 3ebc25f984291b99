-- Every pending log row with each product that it hits.
SELECT product_id AS ct_key, true AS own, change_version, change_operation, commit_time
FROM $pending_log
WHERE source_table = 'product' AND product_id IS NOT NULL
QUALIFY bool_or(changed_columns IS NULL OR list_has_any(changed_columns, tracked))
    OVER (PARTITION BY product_id)
UNION ALL
SELECT d.product_id, false, change_version, change_operation, commit_time
FROM $pending_log l
JOIN $product_dependencies d USING (source_table, changed_id)
WHERE source_table <> 'model_description' OR l.product_model_id = d.product_model_id
