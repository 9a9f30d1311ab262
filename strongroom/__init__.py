"""Strongroom: Spark jobs that load paginated JSON into staging, a Data Vault and data marts."""

__version__ = "0.1.0"
