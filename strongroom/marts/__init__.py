"""Reporting marts. Built from staging, not the vault, so they include rows the vault rejects."""
