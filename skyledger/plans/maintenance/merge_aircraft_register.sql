WITH old_edition AS (
    SELECT tail_number, list_sort(list(DISTINCT [coalesce(manufacturer, ''), coalesce(model, '')])) AS old_types
    FROM aircraft
    GROUP BY tail_number
), new_edition AS (
    SELECT tail_number, list_sort(list(DISTINCT [manufacturer, model])) AS new_types
    FROM aircraft_fields
    GROUP BY tail_number
), merged AS (
    SELECT tail_number, unnest(coalesce(new_types, old_types)) AS pair,
           CASE WHEN old_types IS NULL THEN 'added'
                WHEN new_types IS NULL THEN 'retained'
                WHEN old_types = new_types THEN 'same'
                ELSE 'changed' END AS outcome
    FROM old_edition FULL JOIN new_edition USING (tail_number)
)
SELECT tail_number, pair[1] AS manufacturer, pair[2] AS model, outcome
FROM merged
WHERE tail_number <> ''
