SELECT CASE grouping(carrier_code, flight_year, flight_month)
           WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'carrier' ELSE 'all' END AS grain,
       carrier_code, flight_year, flight_month,
       count(*) AS flights,
       count(*) FILTER (actual_departure = '') AS cancelled,
       count(*) FILTER (actual_departure <> '' AND actual_arrival = '') AS diverted,
       count(arrival_delay) FILTER (actual_departure <> '') AS measured,
       count(*) FILTER (actual_departure <> '' AND arrival_delay < 900) AS on_time,
       on_time / nullif(measured, 0) AS on_time_share
FROM (SELECT *, month(flight_day)::INT AS flight_month FROM parsed_flights WHERE flight_day IS NOT NULL)
GROUP BY ROLLUP (carrier_code, flight_year, flight_month)
HAVING count(*) > 0
