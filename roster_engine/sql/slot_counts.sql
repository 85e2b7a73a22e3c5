SELECT date, job_location, CAST(count(event) AS BIGINT) AS filled_slots, CAST(count(*) AS BIGINT) AS total_slots
FROM roster GROUP BY date, job_location
