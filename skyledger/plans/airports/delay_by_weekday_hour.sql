SELECT origin,
       isodow(make_timestamp(due_off * 1000000))::INT AS weekday,
       hour(make_timestamp(due_off * 1000000))::INT AS hour_of_day,
       count(*) AS flights,
       count(*) FILTER (departure_delay >= 900) AS late,
       avg(departure_delay) AS mean_delay_s
FROM parsed_flights
WHERE origin <> '' AND actual_off IS NOT NULL
GROUP BY ALL
