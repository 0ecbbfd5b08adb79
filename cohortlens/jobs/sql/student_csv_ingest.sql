SELECT * EXCLUDE (delivered_at), $is_valid AS is_valid FROM $csv_records
