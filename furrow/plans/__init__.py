"""The end-to-end jobs: prepare the extracts, build and maintain the panel, and split it."""
