SELECT flight_id,
       concat_ws(',',
           if(flight_day IS NULL, 'bad_date', NULL),
           if(carrier_code = '', 'no_carrier', NULL),
           if(NOT on_route, 'bad_route', NULL),
           if(clocks[1] IS NULL OR clocks[2] IS NULL, 'bad_schedule', NULL),
           if((actual_departure <> '' AND clocks[3] IS NULL) OR (actual_arrival <> '' AND clocks[4] IS NULL),
              'bad_actual', NULL),
           if(actual_arrival <> '' AND actual_departure = '', 'arrival_only', NULL)
       ) AS broken_rules
FROM parsed_flights
WHERE broken_rules <> ''
