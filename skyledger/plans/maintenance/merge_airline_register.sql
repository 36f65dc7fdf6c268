WITH stored AS (
    SELECT carrier_code, list_sort(list(DISTINCT [coalesce(airline, ''), coalesce(country, '')])) AS was
    FROM airlines WHERE carrier_code <> '' GROUP BY carrier_code
), delivered AS (
    SELECT carrier_code, list_sort(list(DISTINCT [airline, country])) AS now
    FROM airline_fields WHERE carrier_code <> '' GROUP BY carrier_code
)
SELECT carrier_code, entry[1] AS airline, entry[2] AS country, outcome
FROM (
    SELECT carrier_code, unnest(coalesce(now, was)) AS entry,
           CASE WHEN was IS NULL THEN 'added'
                WHEN now IS NULL THEN 'retained'
                WHEN was = now THEN 'same'
                ELSE 'changed' END AS outcome
    FROM stored FULL JOIN delivered USING (carrier_code)
)
