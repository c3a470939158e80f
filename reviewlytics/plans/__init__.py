"""Batch jobs: each reads its input, applies operators, saves the result and reports on it."""
