SELECT CAST(catalog_row AS BIGINT) AS catalog_row, task, job_location, date, start_time, end_time, spots, duration,
    website_updated,
    list_filter([CASE WHEN r_null_spots THEN 'null_spots' END, CASE WHEN r_bad_start_time THEN 'bad_start_time' END,
                 CASE WHEN r_bad_end_time THEN 'bad_end_time' END], lambda x: x IS NOT NULL) AS rules
FROM cann WHERE fatal
