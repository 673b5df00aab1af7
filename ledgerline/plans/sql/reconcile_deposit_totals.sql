WITH l AS (SELECT user_id, SUM(amount) AS s, COUNT(*) AS n FROM deposits GROUP BY user_id),
j AS (
  SELECT COALESCE(f.user_id, l.user_id) AS user_id,
         CAST(COALESCE(f.total_deposits, 0) AS DECIMAL(18,2)) AS financial_total,
         CAST(COALESCE(l.s, 0) AS DECIMAL(28,2)) AS ledger_total,
         CAST(COALESCE(l.n, 0) AS BIGINT) AS ledger_rows
  FROM user_financials f FULL JOIN l ON l.user_id = f.user_id)
SELECT *, CAST(financial_total - ledger_total AS DECIMAL(28,2)) AS difference FROM j
WHERE financial_total - ledger_total <> 0
