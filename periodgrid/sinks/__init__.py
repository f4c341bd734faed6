"""Output sinks: catalog tables, databases, CSV files and monthly tables."""
