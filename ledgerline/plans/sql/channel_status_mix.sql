WITH g AS (
  SELECT CASE WHEN channel IS NULL OR trim(channel) = '' THEN 'unknown' ELSE lower(trim(channel)) END AS channel_key,
         status, COUNT(*) AS deposits, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,2)) AS amount
  FROM deposits GROUP BY 1, 2)
SELECT channel_key, status, deposits, amount,
       CAST(ROUND(CAST(deposits AS DECIMAL(38,6)) / SUM(deposits) OVER (PARTITION BY channel_key), 4) AS DECIMAL(5,4)) AS share
FROM g
