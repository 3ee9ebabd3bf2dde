"""Sources and sinks: given tables, raw text lines, CSV files and keyed tables."""
