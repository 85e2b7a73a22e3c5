, days AS (
    SELECT id, date, any_value(email) AS email, any_value(first_name) AS first_name, any_value(last_name) AS last_name,
        bool_or(slot_catalog_row IS NOT NULL) AS served
    FROM matched WHERE row_no IS NOT NULL AND date IS NOT NULL GROUP BY id, date
), missed AS (
    SELECT id, any_value(email) AS email, any_value(first_name) AS first_name, any_value(last_name) AS last_name,
        count(*) AS dates_missed, list(date ORDER BY date) AS missed_dates
    FROM days WHERE NOT served GROUP BY id HAVING count(*) >= 2
)
SELECT *, rank() OVER (ORDER BY dates_missed DESC) AS priority FROM missed
