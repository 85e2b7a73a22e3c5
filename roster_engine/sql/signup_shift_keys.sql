SELECT row_no, key_date, key_location, key_start_min, key_task FROM ksign
