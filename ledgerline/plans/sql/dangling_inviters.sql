SELECT inviter_user_id, COUNT(*) AS invitees FROM user_agents
WHERE inviter_user_id IS NOT NULL AND inviter_user_id NOT IN (SELECT user_id FROM users)
GROUP BY inviter_user_id
