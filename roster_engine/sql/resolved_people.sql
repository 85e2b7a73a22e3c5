, typed AS (
    SELECT DISTINCT id, trim(replace(lower(first_name), 'ß', 'ss'), ' ') AS name,
        trim(replace(lower(email), 'ß', 'ss'), ' ') AS mail, regexp_replace(phone, '[^0-9]', '', 'g') AS digits
    FROM signups
), link AS (
    SELECT id, name || chr(1) || 'email' || mail AS value FROM typed WHERE name <> '' AND mail NOT IN ('', 'none')
    UNION SELECT id, name || chr(1) || 'phone' || digits FROM typed WHERE name <> '' AND digits <> ''
), pair AS (
    SELECT DISTINCT a.id AS a, b.id AS b FROM link a JOIN link b USING (value)
), reach AS (
    WITH RECURSIVE walk(id, other) AS (
        SELECT DISTINCT id, id FROM signups
        UNION SELECT w.id, p.b FROM walk w JOIN pair p ON p.a = w.other
    )
    SELECT id, min(other) AS person_id FROM walk GROUP BY id
)
SELECT id, person_id, count(*) OVER (PARTITION BY person_id) AS ids FROM reach
