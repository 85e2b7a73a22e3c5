-- Shared steps of the statements in this folder: typed export, filled and
-- annotated sign-ups, cleaned sign-ups, cleaned catalog, shift keys, ranked
-- slots and sign-ups, the matched table and the roster. Each statement is
-- this prelude followed by its own SELECT.
WITH
nt AS (
    SELECT ['', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
            '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'] AS l
),
txt AS (
    SELECT e.row_no,
        CASE WHEN list_contains(nt.l, e.task) THEN NULL ELSE e.task END AS task,
        CASE WHEN list_contains(nt.l, e.description) THEN NULL ELSE e.description END AS description,
        CASE WHEN list_contains(nt.l, e.quantity) THEN NULL ELSE e.quantity END AS quantity,
        CASE WHEN list_contains(nt.l, e.date) THEN NULL ELSE e.date END AS date,
        CASE WHEN list_contains(nt.l, e.start_time) THEN NULL ELSE e.start_time END AS start_time,
        CASE WHEN list_contains(nt.l, e.end_time) THEN NULL ELSE e.end_time END AS end_time,
        CASE WHEN list_contains(nt.l, e.hours_tracking) THEN NULL ELSE e.hours_tracking END AS hours_tracking,
        CASE WHEN list_contains(nt.l, e.email) THEN NULL ELSE e.email END AS email,
        CASE WHEN list_contains(nt.l, e.who) THEN NULL ELSE e.who END AS who,
        CASE WHEN list_contains(nt.l, e.first_name) THEN NULL ELSE e.first_name END AS first_name,
        CASE WHEN list_contains(nt.l, e.last_name) THEN NULL ELSE e.last_name END AS last_name,
        CASE WHEN list_contains(nt.l, e.spots_items) THEN NULL ELSE e.spots_items END AS spots_items,
        CASE WHEN list_contains(nt.l, e.assigners) THEN NULL ELSE e.assigners END AS assigners,
        CASE WHEN list_contains(nt.l, e.requester) THEN NULL ELSE e.requester END AS requester,
        CASE WHEN list_contains(nt.l, e.comment) THEN NULL ELSE e.comment END AS comment,
        CASE WHEN list_contains(nt.l, e.phone) THEN NULL ELSE e.phone END AS phone,
        CASE WHEN list_contains(nt.l, e.shirt_size) THEN NULL ELSE e.shirt_size END AS shirt_size,
        CASE WHEN list_contains(nt.l, e.signup_time_gmt) THEN NULL ELSE e.signup_time_gmt END AS signup_time_gmt,
        CASE WHEN list_contains(nt.l, e.checkin_time_gmt) THEN NULL ELSE e.checkin_time_gmt END AS checkin_time_gmt
    FROM signup_export e, nt
),
num AS (
    SELECT *,
        CASE WHEN regexp_full_match(quantity, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*')
             THEN TRY_CAST(regexp_extract(quantity, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AS DOUBLE) END AS q_d,
        CASE WHEN regexp_full_match(spots_items, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*')
             THEN TRY_CAST(regexp_extract(spots_items, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AS DOUBLE) END AS s_d,
        CASE WHEN regexp_full_match(hours_tracking, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*')
             THEN TRY_CAST(regexp_extract(hours_tracking, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AS DOUBLE) END AS h_d
    FROM txt
),
raw AS (
    SELECT CAST(row_no AS BIGINT) AS row_no, task, description,
        CASE WHEN q_d = floor(q_d) THEN CAST(q_d AS INTEGER) END AS quantity,
        date, start_time, end_time, h_d AS hours_tracking, email, who, first_name, last_name,
        CASE WHEN s_d = floor(s_d) THEN CAST(s_d AS INTEGER) END AS spots_items,
        assigners, requester, comment, phone, shirt_size, signup_time_gmt, checkin_time_gmt
    FROM num
),
venue AS (
    SELECT f.row_no, arg_min(r.job_location, r.rule_order) AS venue
    FROM raw f JOIN venue_rules r ON f.task IS NOT NULL AND contains(f.task, r.keyword)
    WHERE f.who IS NOT NULL
    GROUP BY f.row_no
),
ann0 AS (
    SELECT f.*, v.venue,
        CASE WHEN regexp_full_match(f.start_time, '(0?[1-9]|1[0-2]):([0-5]?[0-9])\s+([AaPp][Mm])') THEN
            ((CAST(regexp_extract(f.start_time, '^(0?[1-9]|1[0-2]):([0-5]?[0-9])\s+([AaPp][Mm])$', 1) AS INTEGER) % 12)
             + CASE WHEN upper(regexp_extract(f.start_time, '^(0?[1-9]|1[0-2]):([0-5]?[0-9])\s+([AaPp][Mm])$', 3)) = 'PM' THEN 12 ELSE 0 END) * 60
            + CAST(regexp_extract(f.start_time, '^(0?[1-9]|1[0-2]):([0-5]?[0-9])\s+([AaPp][Mm])$', 2) AS INTEGER)
        END AS start_min,
        CASE WHEN regexp_full_match(f.end_time, '(0?[1-9]|1[0-2]):([0-5]?[0-9])\s+([AaPp][Mm])') THEN
            ((CAST(regexp_extract(f.end_time, '^(0?[1-9]|1[0-2]):([0-5]?[0-9])\s+([AaPp][Mm])$', 1) AS INTEGER) % 12)
             + CASE WHEN upper(regexp_extract(f.end_time, '^(0?[1-9]|1[0-2]):([0-5]?[0-9])\s+([AaPp][Mm])$', 3)) = 'PM' THEN 12 ELSE 0 END) * 60
            + CAST(regexp_extract(f.end_time, '^(0?[1-9]|1[0-2]):([0-5]?[0-9])\s+([AaPp][Mm])$', 2) AS INTEGER)
        END AS end_min,
        regexp_extract_all(f.signup_time_gmt, '\S+') AS toks
    FROM raw f LEFT JOIN venue v ON f.row_no = v.row_no
    WHERE f.who IS NOT NULL
),
ann AS (
    SELECT *,
        CAST(coalesce(len(toks), 0) AS INTEGER) AS tokens,
        task IS NULL AS r_null_task,
        (task IS NOT NULL AND venue IS NULL) AS r_unknown_location,
        start_min IS NULL AS r_bad_start_time,
        end_min IS NULL AS r_bad_end_time,
        coalesce(len(toks), 0) < 2 AS r_bad_signup_time,
        email IS NULL AS r_missing_email,
        spots_items IS DISTINCT FROM 1 AS r_multi_spot
    FROM ann0
),
annf AS (
    SELECT *, (r_null_task OR r_unknown_location OR r_bad_start_time OR r_bad_end_time OR r_bad_signup_time) AS fatal
    FROM ann
),
signups AS (
    SELECT row_no, 'Club Tournament Season' AS event, task, description, venue AS job_location, quantity, date,
        lpad(regexp_extract(start_time, '^(0?[1-9]|1[0-2]):([0-5]?[0-9])\s+([AaPp][Mm])$', 1), 2, '0') || ':'
            || lpad(regexp_extract(start_time, '^(0?[1-9]|1[0-2]):([0-5]?[0-9])\s+([AaPp][Mm])$', 2), 2, '0') || ' '
            || upper(regexp_extract(start_time, '^(0?[1-9]|1[0-2]):([0-5]?[0-9])\s+([AaPp][Mm])$', 3)) AS start_time,
        lpad(regexp_extract(end_time, '^(0?[1-9]|1[0-2]):([0-5]?[0-9])\s+([AaPp][Mm])$', 1), 2, '0') || ':'
            || lpad(regexp_extract(end_time, '^(0?[1-9]|1[0-2]):([0-5]?[0-9])\s+([AaPp][Mm])$', 2), 2, '0') || ' '
            || upper(regexp_extract(end_time, '^(0?[1-9]|1[0-2]):([0-5]?[0-9])\s+([AaPp][Mm])$', 3)) AS end_time,
        hours_tracking,
        sha256(coalesce(email, 'NONE') || ':' || who || ':' || coalesce(first_name, ' ') || ':' || coalesce(last_name, ' ')) AS id,
        coalesce(email, 'NONE') AS email, who,
        coalesce(first_name, ' ') AS first_name, coalesce(last_name, ' ') AS last_name,
        spots_items, assigners, requester, comment, phone, shirt_size,
        toks[1] AS signup_date, toks[2] AS signup_time,
        start_min, end_min
    FROM annf
    WHERE NOT fatal
),
cann0 AS (
    SELECT c.*,
        CASE WHEN regexp_full_match(c.start_time, '(0?[1-9]|1[0-2]):([0-5]?[0-9])\s+([AaPp][Mm])') THEN
            ((CAST(regexp_extract(c.start_time, '^(0?[1-9]|1[0-2]):([0-5]?[0-9])\s+([AaPp][Mm])$', 1) AS INTEGER) % 12)
             + CASE WHEN upper(regexp_extract(c.start_time, '^(0?[1-9]|1[0-2]):([0-5]?[0-9])\s+([AaPp][Mm])$', 3)) = 'PM' THEN 12 ELSE 0 END) * 60
            + CAST(regexp_extract(c.start_time, '^(0?[1-9]|1[0-2]):([0-5]?[0-9])\s+([AaPp][Mm])$', 2) AS INTEGER)
        END AS start_min,
        CASE WHEN regexp_full_match(c.end_time, '(0?[1-9]|1[0-2]):([0-5]?[0-9])\s+([AaPp][Mm])') THEN
            ((CAST(regexp_extract(c.end_time, '^(0?[1-9]|1[0-2]):([0-5]?[0-9])\s+([AaPp][Mm])$', 1) AS INTEGER) % 12)
             + CASE WHEN upper(regexp_extract(c.end_time, '^(0?[1-9]|1[0-2]):([0-5]?[0-9])\s+([AaPp][Mm])$', 3)) = 'PM' THEN 12 ELSE 0 END) * 60
            + CAST(regexp_extract(c.end_time, '^(0?[1-9]|1[0-2]):([0-5]?[0-9])\s+([AaPp][Mm])$', 2) AS INTEGER)
        END AS end_min
    FROM shift_catalog c
),
cann AS (
    SELECT *,
        spots IS NULL AS r_null_spots,
        start_min IS NULL AS r_bad_start_time,
        end_min IS NULL AS r_bad_end_time,
        (spots IS NULL OR start_min IS NULL OR end_min IS NULL) AS fatal
    FROM cann0
),
catalog AS (
    SELECT CAST(catalog_row AS BIGINT) AS catalog_row, task, job_location, date,
        lpad(regexp_extract(start_time, '^(0?[1-9]|1[0-2]):([0-5]?[0-9])\s+([AaPp][Mm])$', 1), 2, '0') || ':'
            || lpad(regexp_extract(start_time, '^(0?[1-9]|1[0-2]):([0-5]?[0-9])\s+([AaPp][Mm])$', 2), 2, '0') || ' '
            || upper(regexp_extract(start_time, '^(0?[1-9]|1[0-2]):([0-5]?[0-9])\s+([AaPp][Mm])$', 3)) AS start_time,
        lpad(regexp_extract(end_time, '^(0?[1-9]|1[0-2]):([0-5]?[0-9])\s+([AaPp][Mm])$', 1), 2, '0') || ':'
            || lpad(regexp_extract(end_time, '^(0?[1-9]|1[0-2]):([0-5]?[0-9])\s+([AaPp][Mm])$', 2), 2, '0') || ' '
            || upper(regexp_extract(end_time, '^(0?[1-9]|1[0-2]):([0-5]?[0-9])\s+([AaPp][Mm])$', 3)) AS end_time,
        start_min, end_min, spots,
        CAST(abs(end_min - start_min) AS DOUBLE) / 60.0 AS duration,
        CASE WHEN list_contains(nt.l, website_updated) THEN NULL ELSE website_updated END AS website_updated
    FROM cann, nt
    WHERE NOT fatal
),
ksign AS (
    SELECT *, date AS key_date, replace(lower(job_location), 'ß', 'ss') AS key_location,
        start_min AS key_start_min, replace(lower(task), 'ß', 'ss') AS key_task
    FROM signups
),
kcat AS (
    SELECT *, date AS key_date, replace(lower(job_location), 'ß', 'ss') AS key_location,
        start_min AS key_start_min, replace(lower(task), 'ß', 'ss') AS key_task
    FROM catalog
),
slots AS (
    SELECT kcat.*, unnest(generate_series(1, spots)) AS copy_no FROM kcat WHERE spots > 0
),
rslots AS (
    SELECT *, row_number() OVER (PARTITION BY key_date, key_location, key_start_min, key_task
                                 ORDER BY job_location, task, catalog_row, copy_no) AS rnk
    FROM slots
),
rsign AS (
    SELECT *, row_number() OVER (PARTITION BY key_date, key_location, key_start_min, key_task
                                 ORDER BY task, first_name, row_no) AS rnk
    FROM ksign
),
matched AS (
    SELECT s.catalog_row AS slot_catalog_row, s.copy_no AS slot_copy_no, s.task AS slot_task,
        s.job_location AS slot_job_location, s.date AS slot_date, s.start_time AS slot_start_time,
        s.end_time AS slot_end_time, s.start_min AS slot_start_min, s.end_min AS slot_end_min,
        s.duration AS slot_duration, g.*
    FROM rslots s FULL OUTER JOIN rsign g
      ON s.key_date = g.key_date AND s.key_location = g.key_location AND s.key_start_min = g.key_start_min
     AND s.key_task = g.key_task AND s.rnk = g.rnk
),
roster AS (
    SELECT CAST(slot_catalog_row AS BIGINT) AS catalog_row, CAST(slot_copy_no AS INTEGER) AS copy_no, row_no, event,
        CASE WHEN row_no IS NOT NULL THEN task ELSE slot_task END AS task, description,
        array_to_string(list_transform(
            regexp_extract_all(CASE WHEN row_no IS NOT NULL THEN job_location ELSE slot_job_location END,
                               '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'),
            lambda w: CASE WHEN regexp_matches(w, '^[\p{Lu}\p{Ll}\p{Lt}]') THEN upper(substring(w, 1, 1)) || lower(substring(w, 2)) ELSE w END),
            '') AS job_location,
        quantity,
        CASE WHEN row_no IS NOT NULL THEN date ELSE slot_date END AS date,
        CASE WHEN row_no IS NOT NULL THEN start_time ELSE slot_start_time END AS start_time,
        CASE WHEN row_no IS NOT NULL THEN end_time ELSE slot_end_time END AS end_time,
        hours_tracking, id, email, who, first_name, last_name, spots_items, assigners, requester, comment, phone,
        shirt_size, signup_date, signup_time,
        CAST(abs(CASE WHEN row_no IS NOT NULL THEN end_min - start_min ELSE slot_end_min - slot_start_min END) AS DOUBLE) / 60.0 AS duration,
        CASE WHEN row_no IS NOT NULL THEN start_min ELSE slot_start_min END AS start_min
    FROM matched
    WHERE slot_catalog_row IS NOT NULL
)
