SELECT * FROM count_by_composite_key ORDER BY airline, flights DESC, manufacturer, model
