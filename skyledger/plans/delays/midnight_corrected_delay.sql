SELECT coalesce(airline, '') AS airline,
       count(*) AS flights,
       count(*) FILTER (departure_delay <> departure_difference OR arrival_delay <> arrival_difference)
           AS corrected_flights,
       (sum(delay_ms) // count(*))::BIGINT AS avg_delay_ms,
       (sum(departure_delay + arrival_delay) * 1000 // count(*))::BIGINT AS corrected_avg_delay_ms
FROM parsed_flights JOIN airlines ON original.carrier_code = airlines.carrier_code
WHERE country = 'United States' AND year_text = '2007' AND delay_ms IS NOT NULL
GROUP BY 1
