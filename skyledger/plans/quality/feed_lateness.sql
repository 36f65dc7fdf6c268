WITH messages AS (
    SELECT update_id, epoch_us(received_at) AS received, epoch_us(issued_at) AS issued, count(*) AS n
    FROM flight_updates
    GROUP BY ALL
), compared AS (
    SELECT *, greatest(max(issued) OVER earlier - issued, 0) AS behind
    FROM messages
    WINDOW earlier AS (ORDER BY received RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT make_timestamp(received)::DATE AS received_day,
       sum(n)::BIGINT AS deliveries,
       count(*) AS messages,
       count(*) FILTER (received - issued > 6 * 3600000000) AS late,
       count(*) FILTER (behind > 0) AS out_of_order,
       max(behind) // 1000 AS max_behind_ms
FROM compared
GROUP BY received_day
