SELECT flight_id, airline, manufacturer, model FROM us_types
