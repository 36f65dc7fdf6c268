SELECT row_number() OVER (ORDER BY departures DESC, origin)::INT AS place, * FROM count_by_key ORDER BY place LIMIT 3
