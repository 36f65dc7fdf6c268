WITH operators AS (
    SELECT tail_number, flight_day, carrier_code
    FROM parsed_flights SEMI JOIN aircraft USING (tail_number)
    WHERE tail_number <> '' AND carrier_code <> '' AND flight_day IS NOT NULL
    GROUP BY tail_number, flight_day, carrier_code
    QUALIFY row_number() OVER (PARTITION BY tail_number, flight_day ORDER BY count(*) DESC, carrier_code) = 1
), spells AS (
    SELECT *, row_number() OVER (PARTITION BY tail_number ORDER BY flight_day)
            - row_number() OVER (PARTITION BY tail_number, carrier_code ORDER BY flight_day) AS spell
    FROM operators
)
SELECT tail_number, min(flight_day) AS first_day, max(flight_day) AS last_day, carrier_code,
       count(*)::INT AS active_days
FROM spells
GROUP BY tail_number, carrier_code, spell
