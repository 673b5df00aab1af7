WITH inv AS (
  SELECT a.inviter_user_id, COUNT(*) AS referrals, SUM(f.total_deposits) AS referred
  FROM user_agents a LEFT JOIN user_financials f ON f.user_id = a.user_id
  WHERE a.inviter_user_id IS NOT NULL GROUP BY a.inviter_user_id
)
SELECT a.user_id AS agent_id, u.username, u.city, a.agent_level,
       CAST(COALESCE(i.referrals, 0) AS BIGINT) AS referrals,
       CAST(COALESCE(i.referred, 0) AS DECIMAL(28,2)) AS referred_deposits
FROM user_agents a JOIN users u ON u.user_id = a.user_id
LEFT JOIN inv i ON i.inviter_user_id = a.user_id
WHERE a.agent_status = 3
ORDER BY referrals DESC, agent_id LIMIT 50
