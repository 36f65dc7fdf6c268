WITH shares AS (
    SELECT origin, flight_year, carrier_code, count(*) AS n,
           count(*) / sum(count(*)) OVER (PARTITION BY origin, flight_year) AS share
    FROM parsed_flights
    WHERE flight_year IS NOT NULL AND '' NOT IN (origin, carrier_code, actual_departure)
    GROUP BY origin, flight_year, carrier_code
)
SELECT origin, flight_year, sum(n)::BIGINT AS departures, count(*) AS carriers,
       first(carrier_code ORDER BY n DESC, carrier_code) AS top_carrier,
       max(share) AS top_share,
       sum(share * share) AS concentration
FROM shares
GROUP BY origin, flight_year
