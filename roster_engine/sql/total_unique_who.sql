SELECT CAST(count(DISTINCT who) AS BIGINT) AS unique_who FROM signups
