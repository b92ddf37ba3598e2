"""Warehouse definitions: the landing table, lookup tables, and bronze, silver and gold layers."""
