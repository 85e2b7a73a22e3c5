, clocks AS (
    SELECT date, job_location, row_no, start_min AS s,
        (CAST(end_time[1:2] AS INTEGER) % 12 + CASE WHEN end_time LIKE '%PM' THEN 12 ELSE 0 END) * 60 + CAST(end_time[4:5] AS INTEGER) AS e
    FROM roster
), runs AS (
    SELECT date, job_location, row_no, s, CASE WHEN e < s THEN e + 1440 ELSE e END AS e FROM clocks WHERE s <> e
), bounds AS (
    SELECT date, job_location, s AS bound FROM runs UNION SELECT date, job_location, e FROM runs
), periods AS (
    SELECT *, lead(bound) OVER (PARTITION BY date, job_location ORDER BY bound) AS until FROM bounds
)
SELECT p.date, p.job_location, CAST(p.bound AS INTEGER) AS from_min, CAST(p.until AS INTEGER) AS to_min,
    count(r.row_no) AS filled_slots, count(*) - count(r.row_no) AS open_slots
FROM periods p JOIN runs r ON r.date = p.date AND r.job_location = p.job_location AND r.s <= p.bound AND r.e >= p.until
GROUP BY ALL
