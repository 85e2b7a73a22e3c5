, cap AS (
    SELECT key_date, key_location, key_start_min, key_task, sum(greatest(spots, 0)) AS capacity FROM kcat GROUP BY ALL
), sites AS (
    SELECT key_date, key_location, CAST(sum(capacity) AS BIGINT) AS total_slots FROM cap GROUP BY ALL HAVING sum(capacity) > 0
), days AS (
    SELECT DISTINCT key_date, key_location, signup_date AS as_of FROM ksign
), shifts AS (
    SELECT d.key_date, d.key_location, d.as_of, c.capacity,
        (SELECT count(*) FROM ksign g WHERE g.key_date = c.key_date AND g.key_location = c.key_location
            AND g.key_start_min = c.key_start_min AND g.key_task = c.key_task AND g.signup_date <= d.as_of) AS signups
    FROM days d JOIN cap c USING (key_date, key_location)
), filled AS (
    SELECT key_date, key_location, as_of, CAST(sum(least(capacity, signups)) AS BIGINT) AS filled_slots FROM shifts GROUP BY ALL
)
SELECT key_date, key_location, as_of, filled_slots, total_slots, filled_slots / total_slots AS filled_percent
FROM filled JOIN sites USING (key_date, key_location)
