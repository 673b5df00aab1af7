SELECT city, CAST(rank AS INTEGER) AS rank, user_id, total_deposits FROM (
  SELECT u.city, u.user_id, f.total_deposits,
         ROW_NUMBER() OVER (PARTITION BY u.city ORDER BY f.total_deposits DESC, u.user_id) AS rank
  FROM users u JOIN user_financials f ON f.user_id = u.user_id
  WHERE f.total_deposits IS NOT NULL)
WHERE rank <= 3
