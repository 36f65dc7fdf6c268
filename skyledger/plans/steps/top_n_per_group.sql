SELECT *, row_number() OVER (PARTITION BY airline ORDER BY flights DESC, manufacturer, model)::INT AS place
FROM count_by_composite_key
QUALIFY place <= 5
