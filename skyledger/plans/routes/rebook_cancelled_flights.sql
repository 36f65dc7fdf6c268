WITH planned AS MATERIALIZED (
    SELECT row_number() OVER () AS nth, flight_id, origin, destination, actual_departure,
           due_off, due_in, actual_off, actual_in
    FROM parsed_flights
    WHERE on_route AND due_in IS NOT NULL
)
SELECT c.flight_id, c.origin, c.destination, make_timestamp(c.due_off * 1000000) AS due_off,
       other.flight_id AS replacement_id, other.actual_in - c.due_in AS lost_s
FROM (SELECT * FROM planned WHERE actual_departure = '') c
LEFT JOIN (SELECT * FROM planned WHERE actual_in IS NOT NULL) other
    ON other.origin = c.origin AND other.destination = c.destination
   AND other.flight_id <> c.flight_id AND other.actual_off >= c.due_off
QUALIFY row_number() OVER (PARTITION BY c.nth ORDER BY other.actual_in, other.flight_id) = 1
