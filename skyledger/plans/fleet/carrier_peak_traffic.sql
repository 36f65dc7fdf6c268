WITH periods AS (
    SELECT DISTINCT carrier_code, actual_off AS began, actual_off + block_time AS ended,
           translate(trim(COLUMNS('^(tail_number|origin|destination)$'), ' '),
                     'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS '\0'
    FROM parsed_flights
    WHERE carrier_code <> '' AND ended IS NOT NULL
), moments AS (
    -- A day's peak is first reached at a departure or at midnight.
    SELECT DISTINCT carrier_code, unnest([began, floor(ended / 86400)::BIGINT * 86400]) AS moment FROM periods
), counts AS (
    SELECT m.carrier_code, make_timestamp(moment * 1000000) AS peak_at, count(*) AS peak_flights
    FROM moments m JOIN periods p ON m.carrier_code = p.carrier_code AND began <= moment AND moment < ended
    GROUP BY ALL
)
SELECT carrier_code, peak_at::DATE AS traffic_day, peak_flights, peak_at
FROM counts
QUALIFY row_number() OVER (PARTITION BY carrier_code, traffic_day ORDER BY peak_flights DESC, peak_at) = 1
