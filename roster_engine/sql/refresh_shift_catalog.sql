SELECT nullif(CAST(catalog_row AS VARCHAR), '') AS catalog_row, nullif(task, '') AS task,
    nullif(job_location, '') AS job_location, nullif(date, '') AS date, nullif(start_time, '') AS start_time,
    nullif(end_time, '') AS end_time, nullif(CAST(spots AS VARCHAR), '') AS spots, nullif(duration, '') AS duration,
    nullif(website_updated, '') AS website_updated
FROM shift_catalog
