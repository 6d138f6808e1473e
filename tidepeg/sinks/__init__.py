"""Warehouse tables, CSV exports and the load audit log."""
