WITH totals AS (
    SELECT origin, destination, carrier_code, count(*) AS n, sum(arrival_delay) AS delay
    FROM parsed_flights
    WHERE on_route AND carrier_code <> '' AND arrival_delay IS NOT NULL
    GROUP BY ALL
)
SELECT origin, destination, carrier_code, n AS flights, delay / n AS mean_delay_s,
       (SELECT sum(rival.delay) / sum(rival.n)
        FROM totals rival
        WHERE rival.origin = totals.origin AND rival.destination = totals.destination
          AND rival.carrier_code <> totals.carrier_code) AS rival_mean_delay_s,
       row_number() OVER (PARTITION BY origin, destination ORDER BY delay / n, carrier_code)::INT AS place
FROM totals
