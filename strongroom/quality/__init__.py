"""Data quality checks and profiles that report what a load will reject, merge or miss."""
