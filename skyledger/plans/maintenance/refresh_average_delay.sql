WITH both_states AS (
    SELECT false AS is_after, * FROM flights
    UNION ALL BY NAME
    SELECT true AS is_after, * FROM merge_flight_updates
), delays AS (
    SELECT is_after, coalesce(airline, '') AS airline, split_part(flight_date, '-', 1) AS year_text,
           [try_cast(t.h AS BIGINT) * 3600 + try_cast(t.m AS BIGINT) * 60 + try_cast(t.s AS BIGINT)
            FOR t IN [regexp_extract(clock, '^[ \t]*(-?[0-9]{1,9}):[ \t]*(-?[0-9]{1,9}):[ \t]*(-?[0-9]{1,9})',
                                     ['h', 'm', 's'])
                      FOR clock IN [scheduled_departure, scheduled_arrival, actual_departure, actual_arrival]]
           ] AS clocks,
           (clocks[3] - clocks[1] + clocks[4] - clocks[2]) * 1000 AS delay_ms
    FROM both_states JOIN airlines USING (carrier_code)
    WHERE country = 'United States'
)
SELECT airline, try_cast(year_text AS INT) AS flight_year,
       count(*) FILTER (NOT is_after) AS flights_before,
       (sum(delay_ms) FILTER (NOT is_after) // nullif(flights_before, 0))::BIGINT AS avg_before_ms,
       count(*) FILTER (is_after) AS flights_after,
       (sum(delay_ms) FILTER (is_after) // nullif(flights_after, 0))::BIGINT AS avg_after_ms
FROM delays
WHERE delay_ms IS NOT NULL AND regexp_full_match(year_text, '[0-9]{4}')
GROUP BY airline, year_text
