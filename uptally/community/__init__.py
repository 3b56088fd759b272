"""Community signals: repository activity, news discussions and search interest."""
