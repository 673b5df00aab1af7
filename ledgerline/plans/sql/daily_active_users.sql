SELECT CAST(CAST(last_active_time AS DATE) AS TIMESTAMP) AS date, COUNT(*) AS count
FROM user_devices WHERE last_active_time IS NOT NULL
GROUP BY 1 ORDER BY 1 DESC LIMIT 30
