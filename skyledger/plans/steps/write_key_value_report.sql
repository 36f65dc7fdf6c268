SELECT row_number() OVER (ORDER BY departures DESC, origin)::INT AS line_no, origin || chr(9) || departures AS line
FROM count_by_key
