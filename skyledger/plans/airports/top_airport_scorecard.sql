WITH left_in_year AS (
    SELECT origin, original.carrier_code, tail_number, delay_ms
    FROM parsed_flights
    WHERE year_text = '2007' AND actual_departure <> ''
), named AS (
    SELECT origin, coalesce(airline, '') AS airline, tail_number, delay_ms
    FROM left_in_year JOIN airlines USING (carrier_code)
    WHERE country = 'United States'
      AND origin IN (SELECT origin FROM left_in_year GROUP BY origin ORDER BY count(*) DESC, origin LIMIT 3)
), typed AS (
    SELECT origin, airline, coalesce(manufacturer, '') AS maker, coalesce(model, '') AS series, count(*) AS n
    FROM named JOIN aircraft USING (tail_number)
    WHERE tail_number <> ''
    GROUP BY ALL
)
SELECT origin, airline, count(*) AS departures,
       (sum(delay_ms) // nullif(count(delay_ms), 0))::BIGINT AS avg_delay_ms,
       (SELECT first(maker || ' ' || series ORDER BY n DESC, maker, series)
        FROM typed
        WHERE typed.origin = named.origin AND typed.airline = named.airline) AS top_type
FROM named
GROUP BY origin, airline
