"""Warehouse, loads, syncs and ready-made jobs over a folder of landed tables."""
