SELECT catalog_row, task, job_location, date, start_time, end_time, start_min, end_min, spots, duration,
    website_updated
FROM catalog
