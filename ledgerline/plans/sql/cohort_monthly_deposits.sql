SELECT CAST(date_trunc('month', u.create_time) AS DATE) AS cohort_month,
       CAST((year(d.create_time) * 12 + month(d.create_time)) - (year(u.create_time) * 12 + month(u.create_time)) AS INTEGER) AS month_offset,
       COUNT(DISTINCT d.user_id) AS payers, COUNT(*) AS deposits, CAST(SUM(d.amount) AS DECIMAL(28,2)) AS amount
FROM deposits d JOIN users u ON u.user_id = d.user_id
WHERE u.create_time IS NOT NULL GROUP BY 1, 2
