WITH RECURSIVE timetable AS (
    SELECT flight_day, origin, destination, due_off, due_in
    FROM parsed_flights
    WHERE on_route AND due_in IS NOT NULL
), hub AS (
    SELECT origin FROM timetable GROUP BY origin ORDER BY count(*) DESC, origin LIMIT 1
), journeys AS (
    SELECT flight_day, destination AS airport, due_in FROM timetable SEMI JOIN hub USING (origin)
    UNION
    SELECT onward.flight_day, onward.destination, onward.due_in
    FROM journeys
    JOIN timetable onward ON onward.flight_day = journeys.flight_day AND onward.origin = airport
                         AND onward.due_off >= journeys.due_in + 45 * 60
)
SELECT flight_day, airport, make_timestamp(min(due_in) * 1000000) AS earliest_arrival
FROM journeys
WHERE airport NOT IN (FROM hub)
GROUP BY flight_day, airport
