SELECT stage, airline,
       row_number() OVER (PARTITION BY stage, airline ORDER BY count(*) DESC, manufacturer, model)::INT AS place,
       manufacturer || ' ' || model AS aircraft_type, count(*) AS flights
FROM (
    SELECT stage, coalesce(airline, '') AS airline,
           coalesce(manufacturer, '') AS manufacturer, coalesce(model, '') AS model
    FROM (SELECT 'before' AS stage, * FROM flights
          UNION ALL BY NAME
          SELECT 'after' AS stage, * FROM merge_flight_updates)
    JOIN airlines USING (carrier_code)
    JOIN aircraft USING (tail_number)
    WHERE country = 'United States' AND tail_number <> ''
)
GROUP BY stage, airline, manufacturer, model
QUALIFY place <= 5
