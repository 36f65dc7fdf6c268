SELECT departure.flight_id, departure.update_id AS departure_update_id, arrival.update_id AS arrival_update_id,
       (epoch_us(arrival.issued) - epoch_us(departure.issued)) // 1000000 AS elapsed_s
FROM timely_updates departure
LEFT JOIN timely_updates arrival
       ON arrival.kind = 'arrived' AND arrival.flight_id = departure.flight_id
      AND arrival.issued BETWEEN departure.issued AND departure.issued + INTERVAL 12 HOURS
WHERE departure.kind = 'departed'
