SELECT CAST(slot_catalog_row AS BIGINT) AS catalog_row, CAST(slot_copy_no AS INTEGER) AS copy_no, row_no
FROM matched WHERE slot_catalog_row IS NOT NULL
