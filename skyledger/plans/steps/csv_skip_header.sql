SELECT line FROM flight_lines WHERE line_no <> 1
