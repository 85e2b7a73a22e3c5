SELECT row_no, task, date, start_time, end_time FROM raw WHERE who IS NULL
