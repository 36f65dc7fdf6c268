SELECT coalesce(country, '') AS country, coalesce(airline, '') AS airline, flight_year,
       count(delay_ms) AS flights,
       count(*) - count(delay_ms) AS unreadable,
       (sum(delay_ms) // nullif(count(delay_ms), 0))::BIGINT AS avg_delay_ms
FROM parsed_flights JOIN airlines ON original.carrier_code = airlines.carrier_code
WHERE flight_year IS NOT NULL AND actual_departure <> '' AND actual_arrival <> ''
GROUP BY 1, 2, 3
