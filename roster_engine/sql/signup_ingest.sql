SELECT row_no, event, task, description, job_location, quantity, date, start_time, end_time, hours_tracking,
    id, email, who, first_name, last_name, spots_items, assigners, requester, comment, phone, shirt_size,
    signup_date, signup_time
FROM signups
