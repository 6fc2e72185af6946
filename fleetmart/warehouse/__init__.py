"""Warehouse tables, auditing and publishing to a reporting target."""
