"""Sources and sinks: stored tables, landed page files and JDBC."""
