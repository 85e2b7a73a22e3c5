SELECT id, CAST(count(hours_tracking) AS BIGINT) AS num_shifts FROM signups GROUP BY id
