"""Sources and sinks: JSON batch files and Parquet tables."""
