"""Statistical models. All are fitted on aggregates, so each needs only one or two scans."""
