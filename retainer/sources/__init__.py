"""Declared schemas, typed scans of the raw tables, and the output workspace."""
