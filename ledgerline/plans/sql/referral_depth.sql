WITH RECURSIVE walk(user_id, cur, depth, path) AS (
  SELECT user_id, user_id, 0, [user_id] FROM user_agents
  UNION ALL
  SELECT w.user_id, a.inviter_user_id, w.depth + 1, list_append(w.path, a.inviter_user_id)
  FROM walk w JOIN user_agents a ON a.user_id = w.cur
  WHERE a.inviter_user_id IS NOT NULL AND NOT list_contains(w.path, a.inviter_user_id)
),
ends AS (
  SELECT w.user_id, w.cur, w.depth,
         (a.user_id IS NULL OR a.inviter_user_id IS NULL) AS is_top
  FROM walk w LEFT JOIN user_agents a ON a.user_id = w.cur
)
SELECT ua.user_id, CAST(e.depth AS INTEGER) AS depth, e.cur AS root_id
FROM user_agents ua LEFT JOIN ends e ON e.user_id = ua.user_id AND e.is_top
