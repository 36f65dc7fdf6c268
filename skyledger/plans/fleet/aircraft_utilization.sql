SELECT tail_number, date_trunc('month', flight_day)::DATE AS month_start,
       count(*) AS flights,
       count(DISTINCT flight_day)::INT AS active_days,
       sum(block_time)::BIGINT AS block_s,
       coalesce(sum(distance) FILTER (distance > 0), 0)::BIGINT AS miles
FROM parsed_flights SEMI JOIN aircraft USING (tail_number)
WHERE tail_number <> '' AND flight_day IS NOT NULL AND block_time IS NOT NULL
GROUP BY 1, 2
