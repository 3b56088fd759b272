"""Readers for the raw tables, landing folders, databases and API pages."""
