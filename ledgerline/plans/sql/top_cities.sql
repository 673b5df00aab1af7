SELECT COALESCE(city, 'Unknown') AS city, count
FROM (SELECT city, COUNT(*) AS count FROM users GROUP BY city
      ORDER BY count DESC, city ASC NULLS LAST LIMIT 15)
