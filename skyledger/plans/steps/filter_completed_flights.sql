SELECT flight_id, carrier_code, flight_date, scheduled_departure, scheduled_arrival, actual_departure, actual_arrival
FROM flights
WHERE split_part(flight_date, '-', 1) = '2007' AND actual_departure <> '' AND actual_arrival <> ''
