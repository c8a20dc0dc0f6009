"""Storage layer: Parquet tables with atomic writes."""
