"""DataFrame operators: staging, monthly alignment, windows, forecasts,
quality checks, loading and sinks."""
