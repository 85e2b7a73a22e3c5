SELECT row_no, venue AS job_location FROM ann WHERE task IS NOT NULL
