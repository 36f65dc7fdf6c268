-- Every flight of a US carrier with a registered aircraft, once per matching pair of register rows.
SELECT flight_id, coalesce(flight_date, '') AS flight_date, coalesce(origin, '') AS origin, tail_number,
       coalesce(airline, '') AS airline,
       coalesce(manufacturer, '') AS manufacturer,
       coalesce(model, '') AS model
FROM flights
JOIN airlines USING (carrier_code)
JOIN aircraft USING (tail_number)
WHERE country = 'United States' AND tail_number <> ''
