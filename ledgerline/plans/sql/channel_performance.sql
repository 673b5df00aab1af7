SELECT COALESCE(u.reg_channel, 'Unknown') AS channel, COUNT(*) AS user_count,
       CAST(COALESCE(SUM(f.total_deposits), 0) AS DECIMAL(28,2)) AS total_deposits,
       CAST(COALESCE(ROUND(SUM(f.total_deposits) / NULLIF(COUNT(f.total_deposits), 0), 2), 0) AS DECIMAL(18,2)) AS avg_deposit,
       CAST(COALESCE(ROUND(SUM(f.balance) / NULLIF(COUNT(f.balance), 0), 2), 0) AS DECIMAL(18,2)) AS avg_balance,
       COUNT(*) FILTER (WHERE f.total_deposits > 0) AS deposited_users
FROM users u LEFT JOIN user_financials f ON f.user_id = u.user_id
GROUP BY u.reg_channel
ORDER BY total_deposits DESC, u.reg_channel ASC NULLS LAST
