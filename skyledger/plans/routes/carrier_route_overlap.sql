WITH networks AS (
    SELECT carrier_code, route, count(*) OVER (PARTITION BY carrier_code) AS routes
    FROM (
        SELECT DISTINCT carrier_code, list_sort([origin, destination]) AS route
        FROM parsed_flights
        WHERE on_route AND carrier_code <> '' AND actual_departure <> ''
    )
)
SELECT a.carrier_code AS carrier_a, b.carrier_code AS carrier_b, a.routes AS routes_a, b.routes AS routes_b,
       count(*) AS shared_routes, count(*) / (a.routes + b.routes - count(*)) AS overlap
FROM networks a JOIN networks b ON a.route = b.route AND a.carrier_code < b.carrier_code
GROUP BY 1, 2, 3, 4
