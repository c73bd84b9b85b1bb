"""Sources and sinks: Parquet scans, text dumps, run folders and catalog tables."""
