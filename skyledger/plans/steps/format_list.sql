SELECT airline, '[' || array_to_string(labels, ',') || ']' AS aircraft_types FROM collect_ranked_list
