"""Structured Streaming jobs.

Each ``start_*`` function takes a streaming DataFrame from any source and a folder for its
checkpoints and tables, and returns the running queries. Restarting with the same folder resumes
from the checkpoint. The ``stream_*`` jobs replay a stored table through these functions for
backfills and test runs, and return the final result. They also resume if given the same ``output``.
"""
