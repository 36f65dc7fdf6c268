WITH messages AS (
    SELECT DISTINCT flight_id, update_id, make_timestamp(epoch_us(issued_at)) AS issued,
           {withdrawn: kind = 'withdrawn', tail_number: coalesce(tail_number, ''),
            actual_departure: coalesce(actual_departure, ''), actual_arrival: coalesce(actual_arrival, '')} AS state
    FROM flight_updates
), changes AS (
    SELECT *
    FROM messages
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY flight_id ORDER BY issued, update_id)
)
SELECT flight_id, (row_number() OVER in_order)::INT AS version, state.*,
       issued AS valid_from, lead(issued) OVER in_order AS valid_to
FROM changes
WINDOW in_order AS (PARTITION BY flight_id ORDER BY issued, update_id)
