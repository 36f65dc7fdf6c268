WITH planned AS MATERIALIZED (
    SELECT row_number() OVER () AS nth, flight_id, tail_number,
           due_off, due_in, carrier_code, origin, destination,
           tail_number IN (SELECT tail_number FROM aircraft WHERE tail_number <> '') AS is_known
    FROM parsed_flights
    WHERE due_in IS NOT NULL AND carrier_code <> '' AND origin <> '' AND destination <> ''
), neighbours AS (
    SELECT *, lead(carrier_code) OVER flown AS next_carrier, lead(origin) OVER flown AS next_origin,
           lead(due_off) OVER flown AS next_off
    FROM (SELECT DISTINCT * EXCLUDE (nth, flight_id) FROM planned WHERE is_known)
    WINDOW flown AS (PARTITION BY tail_number ORDER BY due_off, due_in, carrier_code, origin, destination)
)
SELECT lost.flight_id, count(DISTINCT n.tail_number) AS candidates,
       if(candidates = 1, min(n.tail_number), NULL) AS recovered_tail
FROM (SELECT * FROM planned WHERE NOT is_known) lost
LEFT JOIN neighbours n
    ON n.carrier_code = lost.carrier_code AND n.next_carrier = lost.carrier_code
   AND n.destination = lost.origin AND n.next_origin = lost.destination
   AND n.due_in BETWEEN lost.due_off - 86400 AND lost.due_off
   AND n.next_off BETWEEN lost.due_in AND lost.due_in + 86400
GROUP BY lost.nth, lost.flight_id
