WITH flown AS (
    SELECT translate(trim(COLUMNS('^(tail_number|origin|destination)$'), ' '),
                     'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS '\0',
           regexp_extract(flight_date, '^ *([0-9]{4})[-/.]([0-9]{1,2})[-/.]([0-9]{1,2})(?:[ T]|$)',
                          ['y', 'm', 'd']) AS written,
           (try_cast(concat_ws('-', written['y'], written['m'], written['d']) AS DATE)
               - DATE '1970-01-01') * 86400 AS midnight,
           midnight + clocks[1] + departure_delay AS timed_off,
           coalesce(timed_off, midnight + coalesce(clocks[1], clocks[3], clocks[2], clocks[4])) AS left_at,
           midnight + clocks[1] + scheduled_time + arrival_delay AS timed_in
    FROM parsed_flights
    WHERE actual_departure <> '' OR actual_arrival <> ''
)
SELECT tail_number,
       lag(destination) OVER in_order AS last_airport,
       make_timestamp(lag(timed_in) OVER in_order * 1000000) AS landed_at,
       origin AS next_airport,
       timed_off - lag(timed_in) OVER in_order AS gap_s
FROM (
    SELECT DISTINCT tail_number, left_at, timed_off, timed_in, origin, destination
    FROM flown
    WHERE tail_number <> '' AND left_at IS NOT NULL AND tail_number IN (
        SELECT translate(trim(tail_number, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
        FROM aircraft
    )
)
WINDOW in_order AS (
    PARTITION BY tail_number
    ORDER BY left_at, timed_in NULLS FIRST, origin, destination, timed_off NULLS FIRST
)
QUALIFY last_airport <> '' AND next_airport <> '' AND last_airport <> next_airport
