"""Readers for landed inputs: the source registry, raw-row tables, CSV exports and JSON pages."""
