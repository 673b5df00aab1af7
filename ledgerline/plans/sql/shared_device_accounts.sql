WITH k AS (SELECT user_id, lower(trim(device_id)) AS device_key FROM user_devices WHERE device_id IS NOT NULL)
SELECT device_key, COUNT(*) AS user_count, list_sort(list(user_id)) AS user_ids
FROM k WHERE device_key <> '' GROUP BY 1 HAVING COUNT(*) >= 2
