SELECT flight_id, update_id, kind, make_timestamp(epoch_us(issued_at)) AS issued_at,
       origin, destination, actual_departure, actual_arrival
FROM flight_updates
QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY flight_updates.issued_at DESC, update_id DESC) = 1
    AND kind <> 'withdrawn'
