"""Data sources and sinks: input tables, topics and the tables that jobs maintain."""
