SELECT r.date, r.job_location, count(*) AS assigned, count(e.checkin_time_gmt) AS checked_in,
    count(*) - count(e.checkin_time_gmt) AS no_shows,
    CAST(count(*) - count(e.checkin_time_gmt) AS DOUBLE) / count(*) AS no_show_rate
FROM roster r JOIN raw e ON r.row_no = e.row_no
GROUP BY r.date, r.job_location
