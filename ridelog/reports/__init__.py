"""Class drill-down and rider summary reports, for a single call or a table of calls."""
