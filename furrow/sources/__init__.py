"""Data sources and sinks: extract tables, delivered files and the stored panel."""
