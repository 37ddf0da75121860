"""Input readers: Parquet tables with fixed schemas and XML documents."""
