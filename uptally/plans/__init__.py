"""Ready-to-run queries that each take a SparkSession and a directory of raw tables."""
