WITH periods AS (
    SELECT tail_number, flight_id, due_off, due_in
    FROM parsed_flights SEMI JOIN aircraft USING (tail_number)
    WHERE tail_number <> '' AND actual_departure <> '' AND due_in > due_off
)
SELECT a.tail_number, a.flight_id AS flight_id_a, b.flight_id AS flight_id_b,
       max(least(a.due_in, b.due_in) - greatest(a.due_off, b.due_off)) AS overlap_s
FROM periods a
JOIN periods b ON a.tail_number = b.tail_number AND a.flight_id < b.flight_id
              AND a.due_off < b.due_in AND b.due_off < a.due_in
GROUP BY ALL
