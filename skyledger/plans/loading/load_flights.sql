SELECT carrier_code, flight_date, origin, tail_number,
       scheduled_departure, scheduled_arrival, actual_departure, actual_arrival
FROM flight_fields
WHERE field_count >= 11
