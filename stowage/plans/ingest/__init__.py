"""Ingest raw loader and operator requests as log entries and table updates."""
