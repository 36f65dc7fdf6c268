SELECT carrier_code, outcome, count(*) AS flights
FROM (
    SELECT carrier_code,
           CASE WHEN year_text <> '2007' THEN 'other_year'
                WHEN actual_departure = '' THEN 'not_departed'
                WHEN actual_arrival = '' THEN 'not_arrived'
                WHEN NOT EXISTS (FROM airlines a WHERE a.carrier_code = code) THEN 'unknown_carrier'
                WHEN NOT EXISTS (FROM airlines a WHERE a.carrier_code = code AND country = 'United States')
                    THEN 'other_country'
                WHEN delay_ms IS NULL THEN 'unreadable_clock'
                ELSE 'counted' END AS outcome
    FROM (SELECT *, original.carrier_code AS code FROM parsed_flights)
)
GROUP BY ALL
