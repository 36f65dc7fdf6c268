SELECT flight_date, origin, actual_departure FROM flight_fields WHERE field_count >= 10
