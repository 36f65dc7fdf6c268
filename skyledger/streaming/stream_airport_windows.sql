SELECT origin, window_start,
       count(*) FILTER (kind = 'departed') AS departed,
       count(*) FILTER (kind = 'cancelled') AS cancelled
FROM (
    SELECT origin, kind,
           time_bucket(INTERVAL 15 MINUTES, issued) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM timely_updates
    WHERE kind IN ('departed', 'cancelled') AND origin <> ''
)
GROUP BY origin, window_start
