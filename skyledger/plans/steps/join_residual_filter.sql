SELECT airline, tail_number FROM join_unhinted WHERE tail_number <> ''
