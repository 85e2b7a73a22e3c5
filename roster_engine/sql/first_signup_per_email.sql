SELECT email, row_no FROM (
    SELECT email, row_no, row_number() OVER (PARTITION BY email ORDER BY signup_date, signup_time, id, row_no) AS rn
    FROM signups
) f WHERE rn = 1
