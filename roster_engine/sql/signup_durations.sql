SELECT row_no, CAST(abs(end_min - start_min) AS DOUBLE) / 60.0 AS duration FROM signups
