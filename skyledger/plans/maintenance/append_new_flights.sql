WITH records AS (
    SELECT DISTINCT try_cast(flight_id AS BIGINT) AS flight_id,
           carrier_code, flight_number, flight_date, origin, destination, tail_number,
           scheduled_departure, scheduled_arrival, actual_departure, actual_arrival,
           if(regexp_full_match(distance, '-?[0-9]{1,9}'), try_cast(distance AS INT), NULL) AS distance
    FROM flight_fields
    WHERE field_count >= 12 AND regexp_full_match(fields[1], '[0-9]{1,18}')
)
SELECT * FROM records ANTI JOIN flights USING (flight_id)
