"""Catalog table sinks: target tables, quarantine tables, keyed tables and the load log."""
