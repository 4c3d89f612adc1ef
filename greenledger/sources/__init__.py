"""Sources and sinks: stored tables, CSV files, the table catalog."""
