"""Typed readers that bind columns by name, and CSV output for the downstream model."""
