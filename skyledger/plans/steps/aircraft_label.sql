SELECT tail_number, coalesce(manufacturer, '') || ' ' || coalesce(model, '') AS aircraft_type FROM aircraft
