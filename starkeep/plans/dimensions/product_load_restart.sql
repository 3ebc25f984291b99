SELECT product_id, count(*) AS version_count,
       count(*) FILTER (row_current_flag) AS current_count,
       count(*) FILTER (surrogate_key NOT IN (SELECT surrogate_key FROM product_history))
           AS versions_added,
       max(row_effective_date) AS latest_effective_date, 1::BIGINT AS run_log_entries
FROM $product_incremental_load
GROUP BY product_id
