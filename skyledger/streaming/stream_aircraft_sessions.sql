WITH movements AS (
    SELECT tail_number, kind, issued,
           issued > lag(issued) OVER (PARTITION BY tail_number ORDER BY issued) + INTERVAL 6 HOURS AS after_rest
    FROM timely_updates SEMI JOIN aircraft USING (tail_number)
    WHERE kind IN ('departed', 'arrived') AND tail_number <> ''
)
SELECT tail_number, min(issued) AS first_at, max(issued) AS last_at, count(*) AS messages,
       count(*) FILTER (kind = 'departed') AS departures
FROM (SELECT *, count(*) FILTER (after_rest) OVER (PARTITION BY tail_number ORDER BY issued) AS rests FROM movements)
GROUP BY tail_number, rests
