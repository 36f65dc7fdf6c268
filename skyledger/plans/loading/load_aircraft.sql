SELECT tail_number, manufacturer, model FROM aircraft_fields
