SELECT flight_id, carrier_code, tail_number FROM flights WHERE tail_number <> ''
