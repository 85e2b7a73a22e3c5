, clock AS (SELECT '(0?[1-9]|1[0-2]):([0-5]?[0-9])\s+([AaPp][Mm])' AS form)
, site AS (
    SELECT r.row_no, r.task, r.date,
        (SELECT arg_min(v.job_location, v.rule_order) FROM venue_rules v WHERE contains(r.task, v.keyword)) AS place,
        strptime(upper(regexp_replace(r.start_time, '\s+', ' ')), '%I:%M %p') AS s,
        strptime(upper(regexp_replace(r.end_time, '\s+', ' ')), '%I:%M %p') AS e
    FROM raw r, clock
    WHERE r.date IS NOT NULL AND regexp_full_match(r.start_time, form) AND regexp_full_match(r.end_time, form)
), firsts AS (
    SELECT *, row_number() OVER same AS nth, count(*) OVER (PARTITION BY date, lower(place), s, replace(lower(task), 'ß', 'ss')) AS n
    FROM site WHERE place IS NOT NULL
    WINDOW same AS (PARTITION BY date, lower(place), s, replace(lower(task), 'ß', 'ss') ORDER BY row_no)
)
SELECT row_no AS catalog_row, task, place AS job_location, date, strftime(s, '%I:%M %p') AS start_time, strftime(e, '%I:%M %p') AS end_time,
    CAST(n AS INTEGER) AS spots,
    (abs(date_diff('minute', s, e)) // 60) || ':' || lpad(CAST(abs(date_diff('minute', s, e)) % 60 AS VARCHAR), 2, '0') || ':00' AS duration,
    'x' AS website_updated
FROM firsts WHERE nth = 1
