SELECT flight_id, coalesce(airline, '') AS airline,
       scheduled_departure, scheduled_arrival, actual_departure, actual_arrival
FROM filter_completed_flights JOIN filter_country USING (carrier_code)
