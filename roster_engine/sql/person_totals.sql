SELECT id, first_name, last_name, CAST(coalesce(sum(hours_tracking), 0.0) AS DOUBLE) AS hours_worked,
    CAST(count(hours_tracking) AS BIGINT) AS num_shifts
FROM signups GROUP BY id, first_name, last_name
