"""Sources and sinks: parquet tables, CSV interchange and saved result tables."""
