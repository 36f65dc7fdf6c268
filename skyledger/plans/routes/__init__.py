"""Route analytics: carrier coverage, performance and changes over time."""
