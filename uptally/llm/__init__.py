"""Operators that turn crawled pages and documents into training data for language models.

Unless documented otherwise, null text is treated as an empty string, empty input produces empty
output, and duplicate rows are preserved. Operators that add columns overwrite existing columns
with the same name and keep all others.
"""
