SELECT id, first_name, last_name, CAST(coalesce(sum(hours_tracking), 0.0) AS DOUBLE) AS hours_worked
FROM signups GROUP BY id, first_name, last_name
