-- Every row of flights, with null text read as empty and with its date and clocks as numbers.
-- Times are in seconds unless their name says otherwise; whatever cannot be read is null.
SELECT *,
       origin <> '' AND destination <> '' AND origin <> destination AS on_route,
       split_part(flight_date, '-', 1) AS year_text,
       if(regexp_full_match(year_text, '[0-9]{4}'), try_cast(year_text AS INT), NULL) AS flight_year,
       if(regexp_full_match(flight_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}'),
          try_cast(flight_date AS DATE), NULL) AS flight_day,
       [try_cast(t.h AS BIGINT) * 3600 + try_cast(t.m AS BIGINT) * 60 + try_cast(t.s AS BIGINT)
        FOR t IN [regexp_extract(clock, '^[ \t]*(-?[0-9]{1,9}):[ \t]*(-?[0-9]{1,9}):[ \t]*(-?[0-9]{1,9})',
                                 ['h', 'm', 's'])
                  FOR clock IN [scheduled_departure, scheduled_arrival, actual_departure, actual_arrival]]
       ] AS clocks,
       clocks[1] AS scheduled_departure_s,
       clocks[3] - clocks[1] AS departure_difference,
       clocks[4] - clocks[2] AS arrival_difference,
       (departure_difference + arrival_difference) * 1000 AS delay_ms,
       (departure_difference % 86400 + 129600) % 86400 - 43200 AS departure_delay,
       (arrival_difference % 86400 + 129600) % 86400 - 43200 AS arrival_delay,
       ((clocks[4] - clocks[3]) % 86400 + 86400) % 86400 AS block_time,
       (flight_day - DATE '1970-01-01') * 86400 + clocks[1] AS due_off,
       ((clocks[2] - clocks[1]) % 86400 + 86400) % 86400 AS scheduled_time,
       due_off + scheduled_time AS due_in,
       due_off + departure_delay AS actual_off,
       due_in + arrival_delay AS actual_in
FROM (
    SELECT flight_id, distance, coalesce(COLUMNS(* EXCLUDE (flight_id, distance)), '') AS '\0',
           flights AS original
    FROM flights
)
