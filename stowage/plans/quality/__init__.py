"""Data quality for extracts and loads: cleaning, row counts, schema drift and key collisions."""
