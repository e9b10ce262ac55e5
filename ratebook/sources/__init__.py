"""Input table schemas and readers for Parquet, streaming and database sources."""
