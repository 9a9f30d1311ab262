"""Ingest API pages into flat staging rows: crawling, validating, unpacking and flattening."""
