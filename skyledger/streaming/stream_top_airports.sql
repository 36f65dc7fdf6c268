SELECT flight_year, place, origin, departures FROM airport_ranking_by_year WHERE place <= 3
