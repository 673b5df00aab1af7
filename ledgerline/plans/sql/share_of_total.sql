WITH s AS (
  SELECT 'platform' AS split, COALESCE(reg_source, 'Unknown') AS label, COUNT(*) AS count FROM users GROUP BY reg_source
  UNION ALL
  SELECT 'channel', COALESCE(reg_channel, 'Unknown'), COUNT(*) FROM users GROUP BY reg_channel
  UNION ALL
  SELECT 'im_status', COALESCE(im_user_status, 'Unknown'), COUNT(*) FROM user_im GROUP BY im_user_status
)
SELECT split, label, count,
       CAST(ROUND(CAST(count AS DECIMAL(38,6)) * 100 / SUM(count) OVER (PARTITION BY split), 0) AS INTEGER) AS percent
FROM s
