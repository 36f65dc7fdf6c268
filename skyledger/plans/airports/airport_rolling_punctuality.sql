WITH daily AS (
    SELECT origin, flight_day, count(*) AS flights, count(*) FILTER (departure_delay >= 900) AS late
    FROM parsed_flights
    WHERE origin <> '' AND actual_off IS NOT NULL
    GROUP BY ALL
)
SELECT daily.*, sum(recent.flights)::BIGINT AS flights_28d, sum(recent.late) / sum(recent.flights) AS late_share_28d
FROM daily
JOIN daily recent ON recent.origin = daily.origin AND daily.flight_day - recent.flight_day BETWEEN 0 AND 27
GROUP BY ALL
