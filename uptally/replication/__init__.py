"""Full and incremental replication of database tables."""
