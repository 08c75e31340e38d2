"""Readers for the flat pull logs and the stored provider responses."""
