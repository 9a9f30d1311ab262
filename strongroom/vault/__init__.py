"""Data Vault loading driven by a declarative model of hubs, links and satellites."""
