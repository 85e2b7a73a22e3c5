SELECT catalog_row, CAST(copy_no AS INTEGER) AS copy_no, task, job_location, date, start_time, end_time, duration
FROM slots
