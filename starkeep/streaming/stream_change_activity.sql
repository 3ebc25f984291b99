SELECT date_trunc('hour', commit_time) AS hour_start, source_table, change_operation,
       count(*) AS change_count, max(change_version) AS last_version
FROM (SELECT DISTINCT * FROM change_log)
GROUP BY ALL
