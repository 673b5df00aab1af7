WITH s AS (SELECT user_id, create_time FROM users WHERE create_time IS NOT NULL),
c AS (
  SELECT DISTINCT s.user_id FROM s JOIN deposits d ON d.user_id = s.user_id
  WHERE d.create_time >= s.create_time AND d.create_time < s.create_time + INTERVAL 604800 SECOND)
SELECT CAST(date_trunc('month', s.create_time) AS DATE) AS month, COUNT(*) AS signups,
       COUNT(c.user_id) AS converted, COUNT(c.user_id) / COUNT(*) AS rate
FROM s LEFT JOIN c ON c.user_id = s.user_id GROUP BY 1
