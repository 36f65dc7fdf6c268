SELECT * EXCLUDE (file_id, line_no, line, fields, field_count) FROM flight_fields WHERE field_count >= 12
