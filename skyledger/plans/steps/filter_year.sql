SELECT flight_id, flight_date, origin, actual_departure FROM flights WHERE split_part(flight_date, '-', 1) = '2007'
