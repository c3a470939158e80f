"""Readers and writers for input tables, CSV, scratch space, versioned tables and databases."""
