"""Batch jobs, grouped by subject area.

Each module contains DataFrame transformations that implement the logic, plus one entry point per
job that takes ``(spark, tables)`` and applies them to the Parquet tables in the ``tables``
directory. Jobs that write data also take an ``output`` directory, which defaults to a new path in
shared storage.
"""

# Default reporting year for single-year jobs.
DEFAULT_YEAR = 2007
