SELECT row_no, CAST(row_number() OVER (ORDER BY date NULLS LAST, start_min, job_location, task, first_name, row_no) AS BIGINT) AS position
FROM signups
