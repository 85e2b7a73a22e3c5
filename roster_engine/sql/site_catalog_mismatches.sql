, site AS (
    SELECT e.date, e.task, e.start_time,
        (SELECT arg_min(r.job_location, r.rule_order) FROM venue_rules r WHERE contains(e.task, r.keyword)) AS place
    FROM raw e
),
both_sides AS (
    SELECT date, replace(lower(place), 'ß', 'ss') AS place, start_time, replace(lower(task), 'ß', 'ss') AS task,
        1 AS on_site, NULL AS marked
    FROM site WHERE place IS NOT NULL
    UNION ALL
    SELECT date, replace(lower(job_location), 'ß', 'ss'), start_time, replace(lower(task), 'ß', 'ss'), 0,
        website_updated IS NOT DISTINCT FROM 'x'
    FROM shift_catalog
),
clocked AS (
    SELECT *, regexp_extract(start_time, '^(0?[1-9]|1[0-2]):([0-5]?[0-9])\s+([AaPp])[Mm]$', ['h', 'm', 'p']) AS c
    FROM both_sides WHERE regexp_full_match(start_time, '(0?[1-9]|1[0-2]):([0-5]?[0-9])\s+([AaPp][Mm])')
)
SELECT date AS key_date, place AS key_location,
    CAST((CAST(c.h AS INTEGER) % 12 + CASE WHEN upper(c.p) = 'P' THEN 12 ELSE 0 END) * 60 + CAST(c.m AS INTEGER) AS INTEGER) AS key_start_min,
    task AS key_task,
    CASE WHEN max(on_site) = 1 THEN 'not_in_catalog' ELSE 'not_on_site' END AS problem,
    count(*) AS source_rows, bool_or(marked) AS marked_updated
FROM clocked
GROUP BY 1, 2, 3, 4
HAVING min(on_site) = max(on_site)
