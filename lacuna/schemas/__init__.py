"""Columns, keys and constraints of the two datasets used by the jobs."""
