SELECT CAST(CAST(create_time AS DATE) AS TIMESTAMP) AS date, COUNT(*) AS count
FROM users WHERE create_time IS NOT NULL
GROUP BY 1 ORDER BY 1
