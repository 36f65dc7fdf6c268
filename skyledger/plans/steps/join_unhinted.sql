SELECT flight_id, coalesce(airline, '') AS airline, tail_number FROM flights JOIN filter_country USING (carrier_code)
