WITH RECURSIVE links AS (
    SELECT DISTINCT carrier_code, unnest([origin, destination]) AS airport, unnest([destination, origin]) AS neighbour
    FROM parsed_flights
    WHERE on_route AND carrier_code <> '' AND actual_departure <> ''
), reached AS (
    SELECT carrier_code, airport, airport AS source FROM links
    UNION
    SELECT carrier_code, neighbour, source
    FROM reached JOIN links USING (carrier_code, airport)
    WHERE source < neighbour
)
SELECT carrier_code, airport, min(source) AS component,
       count(*) OVER (PARTITION BY carrier_code, min(source)) AS component_size
FROM reached
GROUP BY carrier_code, airport
