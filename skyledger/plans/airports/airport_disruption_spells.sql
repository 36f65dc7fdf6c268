WITH disrupted AS (
    SELECT origin, flight_day, count(*) AS n, count(*) FILTER (actual_departure = '') AS lost
    FROM parsed_flights
    WHERE origin <> '' AND flight_day IS NOT NULL
    GROUP BY origin, flight_day
    HAVING 5 * lost >= n
), starts AS (
    SELECT origin, flight_day AS first_day
    FROM disrupted today
    WHERE NOT EXISTS (FROM disrupted WHERE origin = today.origin AND flight_day = today.flight_day - 1)
)
SELECT starts.origin, first_day, max(flight_day) AS last_day, count(*)::INT AS days,
       sum(n)::BIGINT AS flights, sum(lost)::BIGINT AS cancelled
FROM disrupted ASOF JOIN starts ON disrupted.origin = starts.origin AND flight_day >= first_day
GROUP BY ALL
