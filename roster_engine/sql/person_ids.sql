SELECT DISTINCT email, who, first_name, last_name, id FROM signups
