SELECT catalog_row, copy_no, task, job_location, date, start_time, end_time, duration
FROM roster WHERE row_no IS NULL
