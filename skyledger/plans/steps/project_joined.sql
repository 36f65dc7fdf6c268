SELECT airline, manufacturer, model FROM us_types
