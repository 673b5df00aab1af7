SELECT channel, COUNT(*) AS completed,
       AVG(epoch(update_time) - epoch(create_time)) AS avg_seconds,
       CAST(MAX(epoch(update_time) - epoch(create_time)) AS BIGINT) AS max_seconds
FROM withdrawals WHERE status = '2' AND update_time IS NOT NULL GROUP BY channel
