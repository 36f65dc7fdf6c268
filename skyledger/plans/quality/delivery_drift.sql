WITH sides AS (
    SELECT false AS delivered, * FROM flights
    UNION ALL BY NAME
    SELECT true AS delivered, * FROM load_flights
), features AS (
    SELECT delivered, left(flight_date, 4)::INT AS flight_year,
           unnest(['carrier_code', 'origin', 'tail_number', 'status']) AS feature,
           unnest([carrier_code, origin, tail_number,
                   CASE WHEN coalesce(actual_departure, '') = '' THEN 'cancelled'
                        WHEN coalesce(actual_arrival, '') = '' THEN 'diverted'
                        ELSE 'completed' END]) AS seen
    FROM sides
    WHERE regexp_full_match(split_part(flight_date, '-', 1), '[0-9]{4}')
), counts AS (
    SELECT feature, flight_year, count_if(NOT delivered) AS held, count_if(delivered) AS sent,
           held / nullif(sum(held) OVER same_year, 0) - sent / sum(sent) OVER same_year AS gap
    FROM features
    GROUP BY feature, flight_year, coalesce(seen, '')
    WINDOW same_year AS (PARTITION BY feature, flight_year)
)
SELECT feature, flight_year, sum(held)::BIGINT AS archive_rows, sum(sent)::BIGINT AS delivery_rows,
       count_if(held = 0)::BIGINT AS new_values, count_if(sent = 0)::BIGINT AS absent_values,
       sum(abs(gap)) / 2 AS drift
FROM counts
GROUP BY 1, 2
HAVING delivery_rows > 0
