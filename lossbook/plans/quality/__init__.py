"""Data quality checks on the raw register export and the cleaned output."""
