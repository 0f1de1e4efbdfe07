"""DataFrame operators: enrichment, quality checks, marts, reports, risk, series and forecasting."""
