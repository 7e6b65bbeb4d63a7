"""Parsing and cleaning of raw transactions, with audit reports on what changed."""
