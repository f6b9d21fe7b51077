"""Data sources and sinks: input tables, scratch tables and exports."""
