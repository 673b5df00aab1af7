SELECT COALESCE(f.user_id, w.user_id) AS user_id, f.balance AS financial_balance, w.balance AS wallet_balance,
       CAST(f.balance - w.balance AS DECIMAL(18,2)) AS difference
FROM user_financials f FULL JOIN wallet_details w ON w.user_id = f.user_id
WHERE f.balance IS NULL OR w.balance IS NULL OR f.balance <> w.balance
