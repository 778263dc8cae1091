"""Source profiling and data quality checks, run before a load is accepted."""
