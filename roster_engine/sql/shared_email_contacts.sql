SELECT email, CAST(count(DISTINCT id) AS BIGINT) AS people, CAST(count(DISTINCT who) AS BIGINT) AS who_names,
    CAST(count(*) AS BIGINT) AS signups
FROM signups GROUP BY email HAVING count(DISTINCT id) >= 2
