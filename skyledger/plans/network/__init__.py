"""Graph analytics on the airport route network."""
