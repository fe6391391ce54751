"""The tenant catalog: load assignments, settings and validation."""
