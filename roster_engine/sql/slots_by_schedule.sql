SELECT catalog_row, CAST(copy_no AS INTEGER) AS copy_no,
    CAST(row_number() OVER (ORDER BY date, start_min, job_location, task, catalog_row, copy_no) AS BIGINT) AS position
FROM slots
