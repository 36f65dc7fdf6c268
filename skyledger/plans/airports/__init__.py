"""Traffic, punctuality and connection metrics by airport."""
