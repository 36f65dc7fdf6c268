WITH cells AS (
    SELECT *,
           regexp_extract(was, '^ *([0-9]{4})[-/.]([0-9]{1,2})[-/.]([0-9]{1,2})(?:[ T]|$)',
                          ['y', 'm', 'd']) AS d,
           regexp_extract(was, '^ *([01][0-9]|2[0-3])[:.]?([0-5][0-9])(?:[.]([0-5][0-9]))? *$',
                          ['h', 'm', 's']) AS c,
           d['y'] || '-' || lpad(d['m'], 2, '0') || '-' || lpad(d['d'], 2, '0') AS as_date,
           CASE column_name WHEN 'carrier_code' THEN 'airlines' WHEN 'tail_number' THEN 'aircraft' END AS register
    FROM (UNPIVOT flights ON COLUMNS(* EXCLUDE (flight_id, distance)) INTO NAME column_name VALUE was)
)
SELECT flight_id, column_name, was,
       CASE WHEN column_name = 'flight_date' AND d.y <> '' AND try_cast(as_date AS DATE) IS NOT NULL
            THEN as_date
            WHEN column_name SIMILAR TO '(scheduled|actual)_.*' AND c.h <> ''
            THEN c.h || ':' || c.m || ':' || lpad(coalesce(c.s, ''), 2, '0')
            WHEN column_name IN ('origin', 'destination')
            THEN translate(trim(was, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
            ELSE near_match END AS now
FROM cells
LEFT JOIN unmatched_keys ON cells.register = unmatched_keys.register AND was = key_value
WHERE was <> now
