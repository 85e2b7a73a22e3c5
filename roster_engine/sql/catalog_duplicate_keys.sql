SELECT key_date, key_location, key_start_min, key_task, CAST(count(*) AS BIGINT) AS catalog_rows,
    CAST(sum(greatest(spots, 0)) AS BIGINT) AS slots, CAST(count(DISTINCT end_min) AS BIGINT) AS distinct_end_times
FROM kcat GROUP BY key_date, key_location, key_start_min, key_task HAVING count(*) >= 2
