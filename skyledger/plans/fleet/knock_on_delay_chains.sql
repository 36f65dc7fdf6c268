WITH legs AS (
    SELECT tail_number, flight_day, due_off, flight_id, departure_delay AS delay, origin, destination
    FROM parsed_flights SEMI JOIN aircraft USING (tail_number)
    WHERE tail_number <> '' AND actual_off IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY tail_number, flight_day, due_off
        ORDER BY flight_id DESC, departure_delay DESC, origin DESC, destination DESC)
), links AS (
    SELECT *, coalesce(delay >= 900 AND lag(delay) OVER in_order >= 900
                       AND lag(destination) OVER in_order = origin, false) AS linked
    FROM legs
    WINDOW in_order AS (PARTITION BY tail_number, flight_day ORDER BY due_off)
), chains AS (
    SELECT *, count(*) FILTER (NOT linked) OVER (PARTITION BY tail_number, flight_day ORDER BY due_off) AS chain
    FROM links
)
SELECT tail_number, flight_day,
       row_number() OVER (PARTITION BY tail_number, flight_day ORDER BY chain)::INT AS chain_no,
       arg_min(flight_id, due_off) AS root_flight_id,
       arg_min(origin, due_off) AS root_airport,
       count(*)::INT AS legs,
       (sum(delay) FILTER (linked))::BIGINT AS knock_on_s
FROM chains
GROUP BY tail_number, flight_day, chain
HAVING count(*) >= 2
