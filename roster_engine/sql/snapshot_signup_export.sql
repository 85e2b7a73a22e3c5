SELECT nullif(CAST(row_no AS VARCHAR), '') AS row_no, nullif(task, '') AS task,
    nullif(description, '') AS description, nullif(quantity, '') AS quantity, nullif(date, '') AS date,
    nullif(start_time, '') AS start_time, nullif(end_time, '') AS end_time,
    nullif(hours_tracking, '') AS hours_tracking, nullif(email, '') AS email, nullif(who, '') AS who,
    nullif(first_name, '') AS first_name, nullif(last_name, '') AS last_name,
    nullif(spots_items, '') AS spots_items, nullif(assigners, '') AS assigners,
    nullif(requester, '') AS requester, nullif(comment, '') AS comment, nullif(phone, '') AS phone,
    nullif(shirt_size, '') AS shirt_size, nullif(signup_time_gmt, '') AS signup_time_gmt,
    nullif(checkin_time_gmt, '') AS checkin_time_gmt
FROM signup_export
