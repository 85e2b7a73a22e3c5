SELECT date, job_location, CAST(count(DISTINCT id) AS BIGINT) AS unique_volunteers
FROM roster GROUP BY date, job_location
