SELECT COALESCE(im_user_status, 'Unknown') AS status, COUNT(*) AS count
FROM user_im GROUP BY im_user_status ORDER BY count DESC, im_user_status ASC NULLS LAST
