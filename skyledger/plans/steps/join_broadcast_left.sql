SELECT flight_id, tail_number, coalesce(manufacturer, '') AS manufacturer, coalesce(model, '') AS model
FROM filter_non_empty JOIN aircraft USING (tail_number)
