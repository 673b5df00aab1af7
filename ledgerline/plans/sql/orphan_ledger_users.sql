SELECT * FROM (
  SELECT 'deposits' AS source_table, user_id, COUNT(*) AS row_count FROM deposits GROUP BY user_id
  UNION ALL SELECT 'withdrawals', user_id, COUNT(*) FROM withdrawals GROUP BY user_id
  UNION ALL SELECT 'wallet_details', user_id, COUNT(*) FROM wallet_details GROUP BY user_id) t
WHERE user_id NOT IN (SELECT user_id FROM users)
