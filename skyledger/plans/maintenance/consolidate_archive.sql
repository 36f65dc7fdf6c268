WITH held AS (
    SELECT * FROM flights UNION ALL BY NAME SELECT * FROM append_new_flights
), fed AS (
    SELECT * EXCLUDE (update_id, kind, issued_at, received_at)
    FROM flight_updates
    QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY issued_at DESC, update_id DESC) = 1
        AND kind <> 'withdrawn'
), checked AS (
    SELECT *, '^[ \t]*-?[0-9]{1,9}:[ \t]*-?[0-9]{1,9}:[ \t]*-?[0-9]{1,9}' AS clock,
           (regexp_full_match(flight_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            AND try_cast(flight_date AS DATE) IS NOT NULL
            AND carrier_code <> '' AND origin <> '' AND destination <> '' AND origin <> destination
            AND regexp_matches(scheduled_departure, clock) AND regexp_matches(scheduled_arrival, clock)
            AND if(actual_departure <> '', regexp_matches(actual_departure, clock), true)
            AND if(actual_arrival <> '', regexp_matches(actual_arrival, clock) AND actual_departure <> '', true)
           ) IS TRUE AS passes
    FROM (SELECT * FROM held ANTI JOIN flight_updates USING (flight_id) UNION ALL BY NAME SELECT * FROM fed)
), postings AS (
    SELECT carrier_code, flight_date, 'opening' AS entry FROM flights
    UNION ALL SELECT carrier_code, flight_date, 'appended' FROM append_new_flights
    UNION ALL SELECT carrier_code, flight_date, 'superseded' FROM held SEMI JOIN flight_updates USING (flight_id)
    UNION ALL SELECT carrier_code, flight_date, 'from_feed' FROM fed
    UNION ALL SELECT carrier_code, flight_date, 'quarantined' FROM checked WHERE NOT passes
    UNION ALL
    SELECT carrier_code, flight_date,
           if(row_number() OVER (PARTITION BY carrier_code, flight_number, flight_date, origin,
                                              if(flight_number <> '', NULL, checked)) = 1,
              'closing', 'duplicates')
    FROM checked WHERE passes
)
SELECT coalesce(carrier_code, '') AS carrier_code,
       if(regexp_full_match(flight_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}'),
          date_trunc('month', try_cast(flight_date AS DATE))::DATE, NULL) AS month_start,
       count(*) FILTER (entry = 'opening') AS opening,
       count(*) FILTER (entry = 'appended') AS appended,
       count(*) FILTER (entry = 'superseded') AS superseded,
       count(*) FILTER (entry = 'from_feed') AS from_feed,
       count(*) FILTER (entry = 'quarantined') AS quarantined,
       count(*) FILTER (entry = 'duplicates') AS duplicates,
       count(*) FILTER (entry = 'closing') AS closing
FROM postings
GROUP BY 1, 2
