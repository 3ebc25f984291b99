SELECT change_version, commit_time,
       timezone('America/New_York', timezone('UTC', commit_time)) AS eastern_time,
       timezone('America/Lima', timezone('UTC', commit_time)) AS lima_time,
       count(*) AS change_count
FROM (SELECT DISTINCT * FROM change_log)
GROUP BY ALL
