"""Measure software package adoption with PySpark."""
