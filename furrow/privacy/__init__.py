"""Measure the re-identification risk left after pseudonymization and reduce it in data releases."""
