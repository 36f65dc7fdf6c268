SELECT carrier_code, airline, country FROM airline_fields
