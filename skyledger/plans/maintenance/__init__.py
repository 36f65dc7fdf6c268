"""Table maintenance: appends, merges, history and incremental aggregates."""
