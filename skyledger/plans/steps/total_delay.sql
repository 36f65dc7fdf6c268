SELECT airline, delay_ms FROM flight_delays
