WITH legs AS (
    SELECT carrier_code, origin, destination, due_off, due_in, actual_off, actual_in
    FROM parsed_flights
    WHERE on_route AND carrier_code <> '' AND actual_off IS NOT NULL AND actual_in IS NOT NULL
)
SELECT a.destination AS airport, a.carrier_code, count(*) AS connections,
       count(*) FILTER (b.actual_off < a.actual_in + 30 * 60) AS missed
FROM legs a
JOIN legs b ON a.carrier_code = b.carrier_code AND a.destination = b.origin
           AND b.due_off BETWEEN a.due_in + 45 * 60 AND a.due_in + 180 * 60
GROUP BY ALL
