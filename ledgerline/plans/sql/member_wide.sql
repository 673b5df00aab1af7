SELECT u.*, f.* EXCLUDE (user_id), a.* EXCLUDE (user_id), d.* EXCLUDE (user_id), i.* EXCLUDE (user_id),
       fu.* EXCLUDE (user_id)
FROM users u
LEFT JOIN user_financials f ON f.user_id = u.user_id
LEFT JOIN user_agents a ON a.user_id = u.user_id
LEFT JOIN user_devices d ON d.user_id = u.user_id
LEFT JOIN user_im i ON i.user_id = u.user_id
LEFT JOIN user_followup fu ON fu.user_id = u.user_id
