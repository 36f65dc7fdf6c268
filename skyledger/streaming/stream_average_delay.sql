SELECT airline, flights, avg_delay_ms FROM midnight_corrected_delay
