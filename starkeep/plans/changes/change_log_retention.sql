WITH aged AS (
    SELECT *, commit_time >= max(commit_time) OVER () - INTERVAL 48 HOUR AS kept
    FROM (SELECT DISTINCT * FROM change_log)
)
SELECT source_table, count(*) FILTER (kept) AS rows_kept,
       count(*) FILTER (NOT kept) AS rows_dropped,
       coalesce(max(change_version) FILTER (NOT kept), 0) AS min_valid_version,
       min(commit_time) FILTER (kept) AS oldest_kept_time,
       min_valid_version <= 5000000000 AS can_resume
FROM aged GROUP BY source_table
