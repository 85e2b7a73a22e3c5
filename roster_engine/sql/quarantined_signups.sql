SELECT row_no, task, description, quantity, date, start_time, end_time, hours_tracking, email, who,
    first_name, last_name, spots_items, assigners, requester, comment, phone, shirt_size, signup_time_gmt,
    checkin_time_gmt,
    list_filter([CASE WHEN r_null_task THEN 'null_task' END, CASE WHEN r_unknown_location THEN 'unknown_location' END,
                 CASE WHEN r_bad_start_time THEN 'bad_start_time' END, CASE WHEN r_bad_end_time THEN 'bad_end_time' END,
                 CASE WHEN r_bad_signup_time THEN 'bad_signup_time' END], lambda x: x IS NOT NULL) AS rules
FROM annf WHERE fatal
