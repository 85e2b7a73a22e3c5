, served AS (
    SELECT DISTINCT id, date FROM matched WHERE slot_catalog_row IS NOT NULL AND row_no IS NOT NULL
), waiting AS (
    SELECT *, row_number() OVER (PARTITION BY id, date ORDER BY signup_date, signup_time, row_no) AS nth
    FROM matched m
    WHERE slot_catalog_row IS NULL AND date IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM served s WHERE s.id = m.id AND s.date = m.date)
), turns AS (
    SELECT *, row_number() OVER (PARTITION BY date, start_min, lower(job_location)
                                 ORDER BY signup_date, signup_time, row_no) AS turn
    FROM waiting WHERE nth = 1
), empty_slots AS (
    SELECT *, row_number() OVER (PARTITION BY date, start_min, lower(job_location) ORDER BY catalog_row, copy_no) AS turn
    FROM roster WHERE row_no IS NULL
)
SELECT t.row_no, t.id, t.email, t.first_name, t.last_name, s.catalog_row, s.copy_no, s.task, s.job_location, s.date,
    s.start_time, s.end_time
FROM turns t JOIN empty_slots s
  ON t.date = s.date AND t.start_min = s.start_min AND lower(t.job_location) = lower(s.job_location) AND t.turn = s.turn
