SELECT CAST(CAST(u.create_time AS DATE) AS TIMESTAMP) AS date, COUNT(*) AS new_users,
       COUNT(*) FILTER (WHERE f.total_deposits > 0) AS deposited,
       CAST(COALESCE(SUM(f.total_deposits), 0) AS DECIMAL(28,2)) AS total_deposits
FROM users u LEFT JOIN user_financials f ON f.user_id = u.user_id
WHERE u.create_time IS NOT NULL
GROUP BY 1 ORDER BY 1 DESC LIMIT 30
