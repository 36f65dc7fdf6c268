SELECT line FROM flight_fields WHERE field_count >= 11
