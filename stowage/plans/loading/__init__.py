"""Load extracts into warehouse tables."""
