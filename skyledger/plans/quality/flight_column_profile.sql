WITH counted AS (
    SELECT column_name, value, count(*) AS n
    FROM flights UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (flight_id, distance))))
    GROUP BY ALL
    UNION ALL
    SELECT column_name, NULL, 0 FROM (DESCRIBE flights) WHERE column_type = 'VARCHAR'
)
SELECT column_name,
       sum(n)::BIGINT AS row_count,
       sum(if(value IS NULL, n, 0))::BIGINT AS nulls,
       sum(if(value = '', n, 0))::BIGINT AS empties,
       count(*) FILTER (value <> '') AS distinct_values,
       (max(length(value)) FILTER (value <> ''))::INT AS max_length,
       first(value ORDER BY n DESC, value) FILTER (value <> '') AS top_value,
       max(n) FILTER (value <> '') AS top_count
FROM counted
GROUP BY column_name
