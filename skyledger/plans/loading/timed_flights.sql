SELECT flight_id, original.carrier_code, original.origin, original.destination, original.tail_number,
       flight_day,
       make_timestamp(due_off * 1000000) AS due_off,
       make_timestamp(due_in * 1000000) AS due_in,
       make_timestamp(actual_off * 1000000) AS actual_off,
       make_timestamp(actual_in * 1000000) AS actual_in
FROM parsed_flights
WHERE due_in IS NOT NULL
