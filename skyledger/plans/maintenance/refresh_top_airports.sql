SELECT stage, flight_year,
       row_number() OVER (PARTITION BY stage, flight_year ORDER BY count(*) DESC, origin)::INT AS place,
       origin, count(*) AS departures
FROM (
    SELECT stage, try_cast(split_part(flight_date, '-', 1) AS INT) AS flight_year, coalesce(origin, '') AS origin
    FROM (SELECT 'before' AS stage, * FROM flights
          UNION ALL BY NAME
          SELECT 'after' AS stage, * FROM merge_flight_updates)
    WHERE regexp_full_match(split_part(flight_date, '-', 1), '[0-9]{4}') AND actual_departure <> ''
)
GROUP BY stage, flight_year, origin
QUALIFY place <= 3
