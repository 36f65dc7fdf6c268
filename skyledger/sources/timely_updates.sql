-- Every message once, if it was received 0 to 6 hours after it was issued. Times are UTC.
SELECT DISTINCT update_id, flight_id, kind, origin, tail_number, make_timestamp(epoch_us(issued_at)) AS issued
FROM flight_updates
WHERE epoch_us(received_at) - epoch_us(issued_at) BETWEEN 0 AND 6 * 3600000000
