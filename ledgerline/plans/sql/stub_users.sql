SELECT user_id, username, phone, create_time, update_time FROM users u
WHERE NOT EXISTS (SELECT 1 FROM user_financials x WHERE x.user_id = u.user_id)
  AND NOT EXISTS (SELECT 1 FROM user_agents x WHERE x.user_id = u.user_id)
  AND NOT EXISTS (SELECT 1 FROM user_devices x WHERE x.user_id = u.user_id)
  AND NOT EXISTS (SELECT 1 FROM user_im x WHERE x.user_id = u.user_id)
  AND NOT EXISTS (SELECT 1 FROM user_followup x WHERE x.user_id = u.user_id)
