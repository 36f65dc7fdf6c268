SELECT row_number() OVER (ORDER BY airline)::INT AS line_no, airline || chr(9) || aircraft_types AS line
FROM format_list
