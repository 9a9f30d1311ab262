"""End-to-end jobs that load input data into warehouse tables."""
