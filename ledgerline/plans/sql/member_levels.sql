SELECT 'Level ' || COALESCE(CAST(member_level AS VARCHAR), 'Unknown') AS level, COUNT(*) AS count
FROM user_agents GROUP BY member_level ORDER BY member_level ASC NULLS LAST
