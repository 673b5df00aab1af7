SELECT file, any_value(feed) AS feed, any_value(run_seq) AS run_seq, COUNT(*) AS total_rows,
       COUNT(DISTINCT record) AS distinct_records, COUNT(*) - COUNT(DISTINCT record) AS repeated_rows
FROM feed_records GROUP BY file
