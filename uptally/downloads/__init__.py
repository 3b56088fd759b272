"""Download log ingestion, rollups, dashboard reports and analyses."""
