SELECT date, job_location, CAST(count(DISTINCT id) AS BIGINT) AS unique_volunteers,
    CAST(count(event) AS BIGINT) AS filled_slots, CAST(count(*) - count(event) AS BIGINT) AS unfilled_slots,
    CAST(count(*) AS BIGINT) AS total_slots, CAST(count(event) AS DOUBLE) / count(*) AS filled_percent
FROM roster GROUP BY date, job_location
UNION ALL
SELECT 'All Days', 'All Locations', CAST((SELECT count(DISTINCT who) FROM signups) AS BIGINT),
    CAST(count(event) AS BIGINT), CAST(count(*) - count(event) AS BIGINT), CAST(count(*) AS BIGINT),
    CASE WHEN count(*) > 0 THEN CAST(count(event) AS DOUBLE) / count(*) END
FROM roster
