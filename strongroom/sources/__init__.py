"""Readers and writers for files, the warehouse, paginated APIs and databases."""
