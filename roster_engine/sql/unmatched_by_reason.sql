SELECT u.date, u.job_location,
    CASE WHEN coalesce(c.capacity, 0) > 0 THEN 'shift_full' ELSE 'no_shift' END AS reason,
    CAST(count(*) AS BIGINT) AS signups
FROM (SELECT * FROM matched WHERE slot_catalog_row IS NULL) u
LEFT JOIN (SELECT key_date, key_location, key_start_min, key_task, sum(greatest(spots, 0)) AS capacity
           FROM kcat GROUP BY ALL) c
  ON u.key_date = c.key_date AND u.key_location = c.key_location AND u.key_start_min = c.key_start_min
 AND u.key_task = c.key_task
GROUP BY 1, 2, 3
