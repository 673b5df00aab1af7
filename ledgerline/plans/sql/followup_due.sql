SELECT fu.user_id, u.username, u.phone, fu.flow_up_time, fu.next_flow_up_time, f.balance, d.last_active_time
FROM user_followup fu JOIN users u ON u.user_id = fu.user_id
LEFT JOIN user_financials f ON f.user_id = fu.user_id
LEFT JOIN user_devices d ON d.user_id = fu.user_id
WHERE fu.next_flow_up_time IS NOT NULL AND fu.next_flow_up_time <= TIMESTAMP '2024-12-31 00:00:00'
