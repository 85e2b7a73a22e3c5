SELECT CAST(row_number() OVER (ORDER BY overflow DESC, key_date, key_location, key_start_min, key_task) AS BIGINT) AS rank,
    key_date, key_location, key_start_min, key_task, capacity, demand, overflow
FROM (
    SELECT d.key_date, d.key_location, d.key_start_min, d.key_task,
        CAST(coalesce(c.capacity, 0) AS BIGINT) AS capacity, CAST(d.demand AS BIGINT) AS demand,
        CAST(d.demand - least(coalesce(c.capacity, 0), d.demand) AS BIGINT) AS overflow
    FROM (SELECT key_date, key_location, key_start_min, key_task, count(*) AS demand FROM ksign GROUP BY ALL) d
    LEFT JOIN (SELECT key_date, key_location, key_start_min, key_task, sum(greatest(spots, 0)) AS capacity
               FROM kcat GROUP BY ALL) c
      ON c.key_date = d.key_date AND c.key_location = d.key_location AND c.key_start_min = d.key_start_min
     AND c.key_task = d.key_task
) x
WHERE overflow > 0
ORDER BY overflow DESC, key_date, key_location, key_start_min, key_task
LIMIT 100
