SELECT airline, (sum(delay_ms) // count(*))::BIGINT AS avg_delay_ms
FROM total_delay
WHERE delay_ms IS NOT NULL
GROUP BY airline
