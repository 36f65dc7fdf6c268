WITH listed AS (
    SELECT 'airlines' AS register, carrier_code AS key_value, count(*) AS entries,
           count(DISTINCT (coalesce(airline, ''), coalesce(country, ''))) AS variants,
           (SELECT count(*) FROM flights WHERE flights.carrier_code = airlines.carrier_code) AS flights
    FROM airlines
    GROUP BY carrier_code
    UNION ALL
    SELECT 'aircraft', tail_number, count(*),
           count(DISTINCT (coalesce(manufacturer, ''), coalesce(model, ''))),
           (SELECT count(*) FROM flights WHERE flights.tail_number = aircraft.tail_number)
    FROM aircraft
    GROUP BY tail_number
)
SELECT *, flights * (entries - 1) AS surplus_rows
FROM listed
WHERE key_value <> '' AND entries > 1
