SELECT row_no, tokens, toks[1] AS signup_date, toks[2] AS signup_time FROM ann
