SELECT COALESCE(city, 'Unknown') AS city, user_count, total_deposits, total_withdrawals, avg_balance FROM (
  SELECT u.city, COUNT(*) AS user_count,
         CAST(COALESCE(SUM(f.total_deposits), 0) AS DECIMAL(28,2)) AS total_deposits,
         CAST(COALESCE(SUM(f.total_withdrawals), 0) AS DECIMAL(28,2)) AS total_withdrawals,
         CAST(COALESCE(ROUND(SUM(f.balance) / NULLIF(COUNT(f.balance), 0), 2), 0) AS DECIMAL(18,2)) AS avg_balance
  FROM users u LEFT JOIN user_financials f ON f.user_id = u.user_id
  GROUP BY u.city
  ORDER BY total_deposits DESC, u.city ASC NULLS LAST LIMIT 20)
