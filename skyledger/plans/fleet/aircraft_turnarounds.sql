WITH legs AS (
    SELECT DISTINCT tail_number, actual_off, actual_in, origin, destination
    FROM parsed_flights SEMI JOIN aircraft USING (tail_number)
    WHERE tail_number <> '' AND actual_off IS NOT NULL AND actual_in IS NOT NULL
), stays AS (
    SELECT destination AS airport, lead(origin) OVER in_order AS next_origin,
           lead(actual_off) OVER in_order - actual_in AS ground_s
    FROM legs
    WINDOW in_order AS (PARTITION BY tail_number ORDER BY actual_off, actual_in, origin, destination)
)
SELECT airport, count(*) AS turns, min(ground_s) AS min_ground_s, avg(ground_s) AS mean_ground_s
FROM stays
WHERE airport <> '' AND airport = next_origin AND ground_s BETWEEN 0 AND 6 * 3600
GROUP BY airport
