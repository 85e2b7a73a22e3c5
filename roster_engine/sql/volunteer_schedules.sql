SELECT id, any_value(email) AS email, any_value(first_name) AS first_name, any_value(last_name) AS last_name,
    count(*) AS shifts,
    list({'date': date, 'start_time': start_time, 'end_time': end_time, 'task': task, 'job_location': job_location}
         ORDER BY date, start_min, job_location, task, first_name, catalog_row, copy_no) AS schedule
FROM roster WHERE row_no IS NOT NULL
GROUP BY id
