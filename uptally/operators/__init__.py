"""General-purpose DataFrame operators, independent of download and repository logic."""
