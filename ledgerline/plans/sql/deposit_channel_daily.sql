SELECT CAST(create_time AS DATE) AS day,
       CASE WHEN channel IS NULL OR trim(channel) = '' THEN 'unknown' ELSE lower(trim(channel)) END AS channel_key,
       COUNT(*) AS deposits, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,2)) AS amount, COUNT(DISTINCT user_id) AS payers
FROM deposits GROUP BY 1, 2
