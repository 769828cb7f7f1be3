"""Data sources and sinks: input directories, topics, databases, tables and exports."""
