, cap AS (
    SELECT key_date, key_location, key_start_min, key_task, count(*) AS capacity FROM rslots GROUP BY ALL
), places AS (
    SELECT *, count(*) FILTER (WHERE signup_date < '2025/07/01') OVER (
        PARTITION BY key_date, key_location, key_start_min, key_task
        ORDER BY task, first_name, row_no ROWS UNBOUNDED PRECEDING) AS before
    FROM rsign
), held AS (
    SELECT p.*, p.rnk <= c.capacity AS has, p.signup_date < '2025/07/01' AND p.before <= c.capacity AS had
    FROM places p JOIN cap c USING (key_date, key_location, key_start_min, key_task)
)
SELECT row_no, CASE WHEN has THEN 'gained' ELSE 'lost' END AS change, id, email, first_name, last_name, task,
    job_location, date, start_time
FROM held WHERE has <> had
