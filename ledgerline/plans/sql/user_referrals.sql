SELECT a.inviter_user_id, u.user_id, u.username, u.phone, u.city, u.create_time, f.total_deposits, f.balance
FROM user_agents a JOIN users u ON u.user_id = a.user_id
LEFT JOIN user_financials f ON f.user_id = u.user_id
WHERE a.inviter_user_id IS NOT NULL
