WITH k AS (
  SELECT user_id, regexp_replace(regexp_replace(phone, '\.0$', ''), '[^0-9]', '', 'g') AS digits FROM users
  WHERE phone IS NOT NULL)
SELECT right(digits, 10) AS phone_key, COUNT(*) AS user_count, list_sort(list(user_id)) AS user_ids
FROM k WHERE length(digits) >= 10 GROUP BY 1 HAVING COUNT(*) >= 2
