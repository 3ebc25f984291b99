SELECT source_table, changed_id, max(change_version) AS last_version,
       count(DISTINCT d.product_id) AS product_count
FROM $pending_log l LEFT JOIN $product_dependencies d USING (source_table, changed_id)
WHERE source_table IN ('category', 'model', 'description') AND changed_id IS NOT NULL
GROUP BY ALL
