SELECT row_no, task, job_location, date, start_time, email, first_name, last_name
FROM matched WHERE slot_catalog_row IS NULL
