SELECT DISTINCT id FROM signups
