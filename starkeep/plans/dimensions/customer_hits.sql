-- Every pending log row with each customer that it hits.
SELECT customer_id AS ct_key, true AS own, change_version, change_operation, commit_time
FROM $pending_log
WHERE source_table = 'customer' AND customer_id IS NOT NULL
QUALIFY bool_or(changed_columns IS NULL OR list_has_any(changed_columns, tracked))
    OVER (PARTITION BY customer_id)
UNION ALL
SELECT o.customer_id, false, change_version, change_operation, commit_time
FROM $pending_log l
JOIN $main_offices o ON o.address_id = l.address_id AND o.customer_id IS NOT NULL
WHERE source_table = 'address'
   OR (source_table = 'customer_address' AND l.customer_id = o.customer_id)
