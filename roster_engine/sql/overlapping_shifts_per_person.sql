, s AS (
    SELECT r.*, g.start_min AS a, CASE WHEN g.end_min < g.start_min THEN g.end_min + 1440 ELSE g.end_min END AS b
    FROM roster r JOIN signups g ON r.row_no = g.row_no WHERE g.start_min <> g.end_min
),
clashing AS (
    SELECT * FROM s x WHERE EXISTS (
        SELECT 1 FROM s y WHERE x.id = y.id AND x.date = y.date AND x.a < y.b AND y.a < x.b
            AND (x.catalog_row <> y.catalog_row OR x.copy_no <> y.copy_no))
),
-- A clash begins at a slot whose start no earlier-starting slot of the day covers.
begins AS (
    SELECT DISTINCT id, date, a FROM clashing x WHERE NOT EXISTS (
        SELECT 1 FROM clashing y WHERE x.id = y.id AND x.date = y.date AND y.a < x.a AND y.b > x.a)
),
numbered AS (
    SELECT c.*, (SELECT count(*) FROM begins n WHERE n.id = c.id AND n.date = c.date AND n.a <= c.a) AS clash_no
    FROM clashing c
)
SELECT id, date, clash_no, count(*) OVER (PARTITION BY id, date, clash_no) AS clash_slots, catalog_row, copy_no, row_no,
    email, first_name, last_name, task, job_location, start_time, end_time
FROM numbered
