, days AS (
    SELECT date, job_location,
        try_strptime(
            regexp_extract(signup_date, '^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})$', 1) || '/'
            || lpad(regexp_extract(signup_date, '^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})$', 2), 2, '0') || '/'
            || lpad(regexp_extract(signup_date, '^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})$', 3), 2, '0'),
            '%Y/%m/%d')::DATE AS signed_day,
        try_strptime(
            regexp_extract(date, '^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})$', 1) || '/'
            || lpad(regexp_extract(date, '^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})$', 2), 2, '0') || '/'
            || lpad(regexp_extract(date, '^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})$', 3), 2, '0'),
            '%Y/%m/%d')::DATE AS shift_day
    FROM signups
), lateness AS (
    SELECT date, job_location, CAST(signed_day - shift_day AS INTEGER) AS days_late FROM days
)
SELECT date, job_location,
    CAST(count(*) AS BIGINT) AS signups,
    CAST(count(*) FILTER (WHERE days_late > 0) AS BIGINT) AS late_signups,
    max(days_late) FILTER (WHERE days_late > 0) AS max_days_late,
    CAST(count(*) FILTER (WHERE days_late > 0) AS DOUBLE) / count(*) AS late_fraction
FROM lateness GROUP BY date, job_location
