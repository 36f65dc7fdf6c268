"""Delay and punctuality by flight, carrier and period."""
