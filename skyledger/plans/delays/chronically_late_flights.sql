SELECT carrier_code, flight_number, origin, destination,
       date_trunc('month', flight_day)::DATE AS month_start,
       count(*) AS flights,
       count(*) FILTER (arrival_delay >= 900) AS late,
       max(arrival_delay) AS worst_delay_s
FROM parsed_flights
WHERE flight_day IS NOT NULL AND arrival_delay IS NOT NULL
  AND '' NOT IN (carrier_code, flight_number, origin, destination)
GROUP BY 1, 2, 3, 4, 5
HAVING count(*) >= 5 AND 2 * late > count(*)
