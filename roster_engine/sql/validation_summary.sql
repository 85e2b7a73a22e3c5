SELECT r.source, r.rule, r.severity, CAST(coalesce(c.n, 0) AS BIGINT) AS issues
FROM (VALUES ('signup', 'null_task', 'fatal'), ('signup', 'unknown_location', 'fatal'),
             ('signup', 'bad_start_time', 'fatal'), ('signup', 'bad_end_time', 'fatal'),
             ('signup', 'bad_signup_time', 'fatal'), ('signup', 'missing_email', 'error'),
             ('signup', 'multi_spot', 'warning'), ('catalog', 'null_spots', 'fatal'),
             ('catalog', 'bad_start_time', 'fatal'), ('catalog', 'bad_end_time', 'fatal')) r(source, rule, severity)
LEFT JOIN (
    SELECT 'signup' AS source, 'null_task' AS rule, count(*) FILTER (WHERE r_null_task) AS n FROM ann
    UNION ALL SELECT 'signup', 'unknown_location', count(*) FILTER (WHERE r_unknown_location) FROM ann
    UNION ALL SELECT 'signup', 'bad_start_time', count(*) FILTER (WHERE r_bad_start_time) FROM ann
    UNION ALL SELECT 'signup', 'bad_end_time', count(*) FILTER (WHERE r_bad_end_time) FROM ann
    UNION ALL SELECT 'signup', 'bad_signup_time', count(*) FILTER (WHERE r_bad_signup_time) FROM ann
    UNION ALL SELECT 'signup', 'missing_email', count(*) FILTER (WHERE r_missing_email) FROM ann
    UNION ALL SELECT 'signup', 'multi_spot', count(*) FILTER (WHERE r_multi_spot) FROM ann
    UNION ALL SELECT 'catalog', 'null_spots', count(*) FILTER (WHERE r_null_spots) FROM cann
    UNION ALL SELECT 'catalog', 'bad_start_time', count(*) FILTER (WHERE r_bad_start_time) FROM cann
    UNION ALL SELECT 'catalog', 'bad_end_time', count(*) FILTER (WHERE r_bad_end_time) FROM cann
) c ON r.source = c.source AND r.rule = c.rule
