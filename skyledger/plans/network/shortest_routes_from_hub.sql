WITH RECURSIVE routes AS (
    SELECT origin, destination, min(distance) AS length, count(*) AS n
    FROM parsed_flights
    WHERE on_route AND actual_departure <> '' AND distance > 0
    GROUP BY origin, destination
), reached (airport, legs, miles) USING KEY (airport) AS (
    (SELECT origin, 0, 0::BIGINT FROM routes GROUP BY origin ORDER BY sum(n) DESC, origin LIMIT 1)
    UNION ALL
    SELECT destination, least(min(reached.legs + 1), min(known.legs)), min(reached.miles + length)
    FROM reached
    JOIN routes ON origin = reached.airport
    LEFT JOIN recurring.reached known ON known.airport = destination
    WHERE known.miles IS NULL OR reached.miles + length < known.miles
    GROUP BY destination
)
SELECT * FROM reached
