SELECT COALESCE(reg_source, 'Unknown') AS platform, COUNT(*) AS count
FROM users GROUP BY reg_source ORDER BY count DESC, reg_source ASC NULLS LAST
