SELECT carrier_code, origin, destination, count(*) AS flights,
       count(*) FILTER (block_time > scheduled_time) AS overran,
       avg(scheduled_time) AS mean_scheduled_s,
       list_sort(list(block_time))[(count(*) + 1) // 2] AS median_s,
       list_sort(list(block_time))[(80 * count(*) + 99) // 100] AS sufficient_s,
       mean_scheduled_s - median_s AS padding_s
FROM parsed_flights
WHERE carrier_code <> '' AND on_route AND delay_ms IS NOT NULL
GROUP BY carrier_code, origin, destination
HAVING count(*) >= 10
