SELECT coalesce(c.key_date, d.key_date) AS key_date, coalesce(c.key_location, d.key_location) AS key_location,
    coalesce(c.key_start_min, d.key_start_min) AS key_start_min, coalesce(c.key_task, d.key_task) AS key_task,
    CAST(coalesce(c.capacity, 0) AS BIGINT) AS capacity, CAST(coalesce(d.demand, 0) AS BIGINT) AS demand,
    CAST(least(coalesce(c.capacity, 0), coalesce(d.demand, 0)) AS BIGINT) AS filled,
    CAST(coalesce(d.demand, 0) - least(coalesce(c.capacity, 0), coalesce(d.demand, 0)) AS BIGINT) AS overflow,
    CAST(coalesce(c.capacity, 0) - least(coalesce(c.capacity, 0), coalesce(d.demand, 0)) AS BIGINT) AS open
FROM (SELECT key_date, key_location, key_start_min, key_task, sum(greatest(spots, 0)) AS capacity
      FROM kcat GROUP BY ALL) c
FULL OUTER JOIN (SELECT key_date, key_location, key_start_min, key_task, count(*) AS demand
      FROM ksign GROUP BY ALL) d
  ON c.key_date = d.key_date AND c.key_location = d.key_location AND c.key_start_min = d.key_start_min
 AND c.key_task = d.key_task
