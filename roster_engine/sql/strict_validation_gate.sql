SELECT CAST(s.n AS BIGINT) AS signup_fatal, CAST(c.n AS BIGINT) AS catalog_fatal, (s.n = 0 AND c.n = 0) AS passed
FROM (SELECT count(*) FILTER (WHERE fatal) AS n FROM annf) s, (SELECT count(*) FILTER (WHERE fatal) AS n FROM cann) c
