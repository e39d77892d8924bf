"""Sources and sinks: stored tables, the message log and logger CSV files."""
