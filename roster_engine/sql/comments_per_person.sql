SELECT id, coalesce(string_agg(comment, chr(10) ORDER BY row_no), '') AS comment
FROM signups GROUP BY id
