WITH d AS (SELECT user_id, COUNT(*) AS dc, SUM(amount) AS dt, MIN(create_time) AS fa, MAX(create_time) AS la
           FROM deposits GROUP BY user_id),
w AS (SELECT user_id, COUNT(*) AS wc, SUM(amount) AS wt FROM withdrawals GROUP BY user_id)
SELECT COALESCE(d.user_id, w.user_id) AS user_id, COALESCE(d.dc, 0) AS deposit_count,
       CAST(COALESCE(d.dt, 0) AS DECIMAL(28,2)) AS deposit_total, COALESCE(w.wc, 0) AS withdrawal_count,
       CAST(COALESCE(w.wt, 0) AS DECIMAL(28,2)) AS withdrawal_total,
       CAST(COALESCE(d.dt, 0) - COALESCE(w.wt, 0) AS DECIMAL(28,2)) AS net,
       d.fa AS first_deposit_at, d.la AS last_deposit_at
FROM d FULL JOIN w ON w.user_id = d.user_id
