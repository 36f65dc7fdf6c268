WITH filings AS (
    SELECT flight_id,
           [coalesce(value, '')
            FOR value IN [carrier_code, flight_number, flight_date, origin, destination, tail_number,
                          scheduled_departure, scheduled_arrival, actual_departure, actual_arrival,
                          distance::VARCHAR]] AS record
    FROM flights
), records AS (
    SELECT try_cast(flight_id AS BIGINT) AS flight_id,
           fields[2:11] || [if(regexp_full_match(distance, '-?[0-9]{1,9}'),
                               try_cast(distance AS INT)::VARCHAR, '')] AS record
    FROM flight_fields
    WHERE field_count >= 12 AND regexp_full_match(fields[1], '[0-9]{1,18}')
), cells AS (
    SELECT flight_id, is_filed,
           unnest(['carrier_code', 'flight_number', 'flight_date', 'origin', 'destination', 'tail_number',
                   'scheduled_departure', 'scheduled_arrival', 'actual_departure', 'actual_arrival',
                   'distance']) AS column_name,
           unnest(record) AS value
    FROM (SELECT *, true AS is_filed FROM filings UNION ALL SELECT *, false FROM records)
)
SELECT flight_id, column_name, max(filed.value) AS archived, sent.value AS delivered
FROM cells sent JOIN cells filed USING (flight_id, column_name)
WHERE filed.is_filed AND NOT sent.is_filed
GROUP BY flight_id, column_name, sent.value
HAVING bool_and(filed.value <> sent.value)
