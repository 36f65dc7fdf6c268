"""Data quality checks that catch problems before they reach a report."""
