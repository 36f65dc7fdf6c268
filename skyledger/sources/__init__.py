"""Readers for stored tables and CSV deliveries."""
