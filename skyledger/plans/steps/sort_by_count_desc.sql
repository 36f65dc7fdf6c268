SELECT * FROM count_by_key ORDER BY departures DESC, origin
