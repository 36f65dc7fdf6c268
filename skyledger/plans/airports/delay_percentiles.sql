SELECT origin, n AS flights,
       delays[(50 * n + 99) // 100] AS p50_s,
       delays[(90 * n + 99) // 100] AS p90_s,
       delays[(99 * n + 99) // 100] AS p99_s,
       delays[n] AS max_s
FROM (
    SELECT origin, count(*) AS n, list(departure_delay ORDER BY departure_delay) AS delays
    FROM parsed_flights
    WHERE origin <> '' AND departure_delay IS NOT NULL
    GROUP BY origin
)
