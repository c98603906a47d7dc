"""Readers and writers for input tables, the landing directory, the fact table and CSV exports."""
