SELECT row_no, start_min, end_min FROM ann
