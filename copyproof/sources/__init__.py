"""Data sources and sinks: files, catalogs, databases and reports."""
