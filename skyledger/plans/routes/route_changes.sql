WITH yearly AS (
    SELECT flight_year, carrier_code, origin, destination, count(*) AS n
    FROM parsed_flights
    WHERE flight_year IS NOT NULL AND on_route AND carrier_code <> '' AND actual_departure <> ''
    GROUP BY ALL
), year_before AS (
    SELECT * REPLACE (flight_year + 1 AS flight_year) FROM yearly
)
SELECT flight_year, carrier_code, origin, destination,
       if(yearly.n IS NULL, 'closed', 'opened') AS outcome,
       coalesce(yearly.n, year_before.n) AS flights
FROM yearly FULL JOIN year_before USING (flight_year, carrier_code, origin, destination)
WHERE (yearly.n IS NULL OR year_before.n IS NULL)
  AND flight_year IN (SELECT flight_year FROM yearly INTERSECT SELECT flight_year FROM year_before)
