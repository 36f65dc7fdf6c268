SELECT airline, list(manufacturer || ' ' || model ORDER BY place) AS labels FROM top_n_per_group GROUP BY airline
