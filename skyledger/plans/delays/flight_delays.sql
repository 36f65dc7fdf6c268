SELECT flight_id, coalesce(airline, '') AS airline,
       departure_difference * 1000 AS departure_delay_ms,
       arrival_difference * 1000 AS arrival_delay_ms,
       delay_ms
FROM parsed_flights JOIN airlines ON original.carrier_code = airlines.carrier_code
WHERE country = 'United States' AND year_text = '2007' AND actual_departure <> '' AND actual_arrival <> ''
