"""The three standard reports, which read a delivery of CSV files and write sorted text."""

# Report file names, relative to the output prefix.
TOP_AIRPORTS_REPORT = "TopAirports_results_{size}.txt"
AVERAGE_DELAY_REPORT = "AverageDelayUS_results_{size}.txt"
POPULAR_AIRCRAFT_REPORT = "MostPopular_results_{size}.txt"
