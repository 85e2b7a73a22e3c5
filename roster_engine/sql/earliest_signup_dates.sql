SELECT id, first_name, last_name, signup_time, email, min(signup_date) AS signup_date
FROM signups GROUP BY id, first_name, last_name, signup_time, email
