"""Continuous and incremental versions of the reports."""
