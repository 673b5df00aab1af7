SELECT COUNT(*) AS total FROM users u
WHERE (u.username ILIKE '%a_%' OR u.phone ILIKE '%a_%') AND u.reg_source = 'Android'
