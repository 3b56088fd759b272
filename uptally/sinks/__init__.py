"""Writers that commit loads atomically."""
