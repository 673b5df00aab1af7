WITH r AS (
  SELECT 'deposits' AS ledger, user_id, amount, status, create_time FROM deposits
  UNION ALL SELECT 'withdrawals', user_id, amount, status, create_time FROM withdrawals)
SELECT CAST(create_time AS DATE) AS day, ledger, status, COUNT(*) AS row_count,
       CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,2)) AS amount, COUNT(DISTINCT user_id) AS users
FROM r GROUP BY 1, 2, 3
