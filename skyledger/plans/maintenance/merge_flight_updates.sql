SELECT *, NULL::BIGINT AS update_id
FROM flights ANTI JOIN flight_updates USING (flight_id)
UNION ALL BY NAME
SELECT * EXCLUDE (kind, issued_at, received_at)
FROM flight_updates
QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY issued_at DESC, update_id DESC) = 1
    AND kind <> 'withdrawn'
