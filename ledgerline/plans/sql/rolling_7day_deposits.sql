WITH daily AS (
  SELECT CAST(create_time AS DATE) AS day, COUNT(*) AS n, SUM(amount) AS s FROM deposits GROUP BY 1),
cal AS (
  SELECT CAST(unnest(generate_series(MIN(day), MAX(day), INTERVAL 1 DAY)) AS DATE) AS day FROM daily),
f AS (
  SELECT cal.day, COALESCE(daily.n, 0) AS daily_rows, CAST(COALESCE(daily.s, 0) AS DECIMAL(28,2)) AS daily_amount
  FROM cal LEFT JOIN daily ON daily.day = cal.day)
SELECT day, daily_rows, daily_amount,
       CAST(SUM(daily_amount) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS rolling_7d
FROM f
