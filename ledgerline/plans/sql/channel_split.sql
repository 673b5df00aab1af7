SELECT COALESCE(reg_channel, 'Unknown') AS channel, COUNT(*) AS count
FROM users GROUP BY reg_channel ORDER BY count DESC, reg_channel ASC NULLS LAST
