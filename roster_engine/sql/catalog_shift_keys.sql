SELECT catalog_row, key_date, key_location, key_start_min, key_task FROM kcat
