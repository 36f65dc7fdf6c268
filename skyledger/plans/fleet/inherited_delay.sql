WITH legs AS (
    SELECT DISTINCT tail_number, actual_off, actual_in, origin, destination,
                    carrier_code, departure_delay, arrival_delay, due_off
    FROM parsed_flights
    WHERE tail_number <> '' AND tail_number IN (SELECT tail_number FROM aircraft)
      AND actual_off IS NOT NULL AND actual_in IS NOT NULL
), turns AS (
    SELECT *,
           if(origin <> '' AND origin = lag(destination) OVER in_order,
              greatest(0, least(lag(actual_in) OVER in_order + 1800 - due_off,
                                lag(arrival_delay) OVER in_order, departure_delay)),
              0) AS inherited
    FROM legs
    WINDOW in_order AS (PARTITION BY tail_number ORDER BY actual_off, actual_in, origin, destination,
                                                          carrier_code, departure_delay, arrival_delay)
)
SELECT carrier_code, count(*) AS late_departures, sum(departure_delay)::BIGINT AS delay_s,
       sum(inherited)::BIGINT AS inherited_s, inherited_s / delay_s AS inherited_share
FROM turns
WHERE departure_delay >= 900
GROUP BY carrier_code
