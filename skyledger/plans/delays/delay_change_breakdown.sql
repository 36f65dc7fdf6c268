WITH routes AS (
    SELECT coalesce(airline, '') AS airline, flight_year, origin, destination,
           count(*) AS flown, sum(delay_ms) AS total, total / flown AS mean
    FROM parsed_flights JOIN airlines ON original.carrier_code = airlines.carrier_code
    WHERE country = 'United States' AND flight_year IS NOT NULL AND delay_ms IS NOT NULL
    GROUP BY 1, 2, 3, 4
), shares AS (
    SELECT *, flown / sum(flown) OVER (PARTITION BY airline, flight_year) AS part FROM routes
), yearly AS (
    SELECT airline, flight_year, count(*) AS served, sum(total) / sum(flown) AS mean
    FROM routes GROUP BY 1, 2
), kept AS (
    SELECT b.airline, b.flight_year, count(*) AS served,
           sum((b.mean - a.mean) * (a.part + b.part) / 2) AS performance,
           sum((b.part - a.part) * (a.mean + b.mean) / 2) AS mix
    FROM shares a JOIN shares b USING (airline, origin, destination)
    WHERE b.flight_year = a.flight_year + 1
    GROUP BY 1, 2
)
SELECT b.airline, b.flight_year, coalesce(kept.served, 0) AS kept_routes, b.mean - a.mean AS change_ms,
       coalesce(performance, 0) AS performance_ms, coalesce(mix, 0) AS mix_ms,
       if(kept_routes = greatest(a.served, b.served), 0, change_ms - performance_ms - mix_ms) AS network_ms
FROM yearly a
JOIN yearly b ON b.airline = a.airline AND b.flight_year = a.flight_year + 1
LEFT JOIN kept ON kept.airline = b.airline AND kept.flight_year = b.flight_year
