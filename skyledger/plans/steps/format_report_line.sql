SELECT origin || chr(9) || departures AS line FROM count_by_key
