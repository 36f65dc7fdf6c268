WITH hours AS (
    SELECT origin, due_off,
           count(*) OVER (PARTITION BY origin ORDER BY due_off RANGE BETWEEN CURRENT ROW AND 3599 FOLLOWING) AS n
    FROM parsed_flights
    WHERE origin <> '' AND due_off IS NOT NULL
)
SELECT origin, count(*) AS flights,
       make_timestamp(first(due_off ORDER BY n DESC, due_off) * 1000000) AS peak_start,
       max(n) AS peak_departures
FROM hours
GROUP BY origin
