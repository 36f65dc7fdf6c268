WITH timed AS (
    SELECT flight_id, origin, destination, block_time AS duration_s
    FROM parsed_flights
    WHERE on_route AND block_time IS NOT NULL
), routes AS (
    SELECT origin, destination, list_sort(durations)[middle] AS median_s,
           list_sort([abs(duration - median_s) FOR duration IN durations])[middle] AS spread_s
    FROM (
        SELECT origin, destination, list(duration_s) AS durations, (count(*) + 1) // 2 AS middle
        FROM timed
        GROUP BY origin, destination
        HAVING count(*) >= 10
    )
)
SELECT timed.*, median_s, spread_s
FROM timed JOIN routes USING (origin, destination)
WHERE abs(duration_s - median_s) > greatest(5 * spread_s, 1800)
