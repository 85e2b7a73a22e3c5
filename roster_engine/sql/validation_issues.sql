SELECT source, CAST(record_no AS BIGINT) AS record_no, rule, severity, who, email, task, date, start_time FROM (
    SELECT 'signup' AS source, row_no AS record_no, 'null_task' AS rule, 'fatal' AS severity, who, email, task, date, start_time FROM ann WHERE r_null_task
    UNION ALL SELECT 'signup', row_no, 'unknown_location', 'fatal', who, email, task, date, start_time FROM ann WHERE r_unknown_location
    UNION ALL SELECT 'signup', row_no, 'bad_start_time', 'fatal', who, email, task, date, start_time FROM ann WHERE r_bad_start_time
    UNION ALL SELECT 'signup', row_no, 'bad_end_time', 'fatal', who, email, task, date, start_time FROM ann WHERE r_bad_end_time
    UNION ALL SELECT 'signup', row_no, 'bad_signup_time', 'fatal', who, email, task, date, start_time FROM ann WHERE r_bad_signup_time
    UNION ALL SELECT 'signup', row_no, 'missing_email', 'error', who, email, task, date, start_time FROM ann WHERE r_missing_email
    UNION ALL SELECT 'signup', row_no, 'multi_spot', 'warning', who, email, task, date, start_time FROM ann WHERE r_multi_spot
    UNION ALL SELECT 'catalog', catalog_row, 'null_spots', 'fatal', NULL, NULL, task, date, start_time FROM cann WHERE r_null_spots
    UNION ALL SELECT 'catalog', catalog_row, 'bad_start_time', 'fatal', NULL, NULL, task, date, start_time FROM cann WHERE r_bad_start_time
    UNION ALL SELECT 'catalog', catalog_row, 'bad_end_time', 'fatal', NULL, NULL, task, date, start_time FROM cann WHERE r_bad_end_time
) i
