WITH flown AS (
    SELECT 'airlines' AS register, carrier_code AS key_value, count(*) AS flights FROM flights GROUP BY 2
    UNION ALL
    SELECT 'aircraft', tail_number, count(*) FROM flights GROUP BY 2
), listed AS (
    SELECT 'airlines' AS register, carrier_code AS key_value FROM airlines
    UNION ALL
    SELECT 'aircraft', tail_number FROM aircraft
)
SELECT flown.*,
       (SELECT min(near.key_value)
        FROM listed near
        WHERE near.register = flown.register AND near.key_value <> ''
          AND translate(trim(near.key_value, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
            = translate(trim(flown.key_value, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
       ) AS near_match
FROM flown ANTI JOIN listed USING (register, key_value)
WHERE key_value <> ''
