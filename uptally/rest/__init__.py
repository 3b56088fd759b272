"""Declarative extraction from paginated REST APIs."""
