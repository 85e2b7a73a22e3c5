SELECT date, job_location, CAST(count(*) - count(event) AS BIGINT) AS unfilled_slots,
    CAST(count(event) AS DOUBLE) / count(*) AS filled_percent
FROM roster GROUP BY date, job_location
