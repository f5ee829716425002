"""Sources and sinks: data folders, landed files, topics and tables."""
