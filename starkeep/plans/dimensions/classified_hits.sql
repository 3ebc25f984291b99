-- The operation and local times of every entity in the caller's table "hits".
WITH folded AS (
    SELECT ct_key,
           arg_min(change_operation, change_version) FILTER (own) AS first_operation,
           arg_max(change_operation, change_version) FILTER (own) AS last_operation,
           arg_min(commit_time, change_version) FILTER (own) AS first_own,
           max(commit_time) FILTER (own) AS last_own,
           max(commit_time) AS last_hit
    FROM hits GROUP BY ct_key
)
SELECT (SELECT max(change_version) FROM change_log) AS ct_current_version, ct_key,
       CASE WHEN first_operation = 'I' THEN 'I' WHEN last_operation = 'D' THEN 'D' ELSE 'U' END
           AS ct_operation,
       timezone('America/New_York', timezone('UTC', if(ct_operation = 'I', first_own, NULL)))
           AS ct_insertion_time,
       timezone('America/New_York', timezone('UTC', if(ct_operation = 'U', last_hit, last_own)))
           AS ct_last_mod_time
FROM folded
WHERE (first_operation = 'I' AND last_operation = 'D') IS NOT TRUE
