"""Reporting tables derived from typed feeds and from the vault."""
