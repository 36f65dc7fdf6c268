"""Standalone jobs for each step of the three standard reports.

These expose intermediate results, so an unexpected figure can be traced to its cause. They run
the same functions as the reports, over full tables.
"""
