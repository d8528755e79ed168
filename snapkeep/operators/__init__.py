"""DataFrame operators: transforms of a batch, reports, run-log monitoring."""
