"""Warehouse table definitions, storage layer and load strategies."""
