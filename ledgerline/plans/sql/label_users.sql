SELECT u.user_id, u.username, CASE WHEN u.user_status = 0 THEN 'Active' ELSE 'Banned' END AS status_label,
       COALESCE(f.balance, 0) AS balance, COALESCE(f.total_deposits, 0) AS total_deposits,
       CAST(d.last_active_time AS DATE) AS last_active_date
FROM users u LEFT JOIN user_financials f ON f.user_id = u.user_id
LEFT JOIN user_devices d ON d.user_id = u.user_id
