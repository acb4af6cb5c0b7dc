"""Data sources and sinks: raw tables, the data lake, text files and databases."""
