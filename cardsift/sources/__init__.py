"""Data sources and sinks: datasets, CSV and JSON files, feeds and lake tables."""
