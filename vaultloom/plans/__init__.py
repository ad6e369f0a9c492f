"""Declarative definitions of table schemas and Data Vault models."""
