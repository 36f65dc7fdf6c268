WITH leading_types AS (
    SELECT airline, manufacturer || ' ' || model AS label,
           row_number() OVER (PARTITION BY airline ORDER BY count(*) DESC, manufacturer, model) AS nth
    FROM flight_fields
    JOIN airline_fields USING (carrier_code)
    JOIN aircraft_fields USING (tail_number)
    WHERE field_count >= 7 AND country = 'United States' AND tail_number <> ''
    GROUP BY airline, manufacturer, model
    QUALIFY nth <= 5
)
SELECT row_number() OVER (ORDER BY airline)::INT AS place, airline,
       '[' || string_agg(label, ',' ORDER BY nth) || ']' AS aircraft_types
FROM leading_types
GROUP BY airline
ORDER BY place
