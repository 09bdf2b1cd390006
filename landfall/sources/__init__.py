"""Discovers deliveries in a landing directory and reads them with lineage columns."""
