"""Data quality: rule suites, cross-layer audits and raw data profiling."""
