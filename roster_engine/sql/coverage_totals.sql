SELECT 'All Days' AS date, 'All Locations' AS job_location,
    CAST((SELECT count(DISTINCT who) FROM signups) AS BIGINT) AS unique_volunteers,
    CAST(count(event) AS BIGINT) AS filled_slots, CAST(count(*) - count(event) AS BIGINT) AS unfilled_slots,
    CAST(count(*) AS BIGINT) AS total_slots,
    CASE WHEN count(*) > 0 THEN CAST(count(event) AS DOUBLE) / count(*) END AS filled_percent
FROM roster
