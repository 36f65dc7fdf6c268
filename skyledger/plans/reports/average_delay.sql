WITH counted AS (
    SELECT airline,
           [try_cast(t.h AS BIGINT) * 3600 + try_cast(t.m AS BIGINT) * 60 + try_cast(t.s AS BIGINT)
            FOR t IN [regexp_extract(clock, '^[ \t]*(-?[0-9]{1,9}):[ \t]*(-?[0-9]{1,9}):[ \t]*(-?[0-9]{1,9})',
                                     ['h', 'm', 's'])
                      FOR clock IN fields[8:11]]
           ] AS clocks
    FROM flight_fields JOIN airline_fields USING (carrier_code)
    WHERE field_count >= 11 AND country = 'United States' AND split_part(flight_date, '-', 1) = '2007'
      AND actual_departure <> '' AND actual_arrival <> ''
)
SELECT row_number() OVER (ORDER BY airline)::INT AS place, airline,
       (sum(clocks[3] - clocks[1] + clocks[4] - clocks[2]) * 1000 // count(*))::BIGINT AS avg_delay_ms
FROM counted
GROUP BY airline
ORDER BY place
