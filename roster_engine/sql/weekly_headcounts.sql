, present AS (
    SELECT id, job_location, strftime(date_trunc('week', try_strptime(CASE WHEN regexp_full_match(date, '\d{4}/\d\d/\d\d') THEN date END, '%Y/%m/%d')), '%Y/%m/%d') AS week
    FROM roster WHERE row_no IS NOT NULL
)
SELECT week, job_location, count(DISTINCT id) AS volunteers FROM present WHERE week IS NOT NULL GROUP BY ALL
UNION ALL SELECT week, 'All Locations', count(DISTINCT id) FROM present WHERE week IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'All Days', job_location, count(DISTINCT id) FROM present GROUP BY ALL
UNION ALL SELECT 'All Days', 'All Locations', count(DISTINCT id) FROM present
