SELECT *, count(*) OVER same_flight AS copies
FROM flights
WINDOW same_flight AS (
    PARTITION BY carrier_code, flight_number, flight_date, origin,
                 if(carrier_code <> '' AND flight_number <> '' AND flight_date <> '' AND origin <> '', NULL, flights)
)
QUALIFY 1 = row_number() OVER (
    same_flight
    ORDER BY flight_id DESC, destination DESC NULLS LAST, tail_number DESC NULLS LAST,
             scheduled_departure DESC NULLS LAST, scheduled_arrival DESC NULLS LAST,
             actual_departure DESC NULLS LAST, actual_arrival DESC NULLS LAST, distance DESC NULLS LAST
)
