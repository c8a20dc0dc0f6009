"""Data sources: the paginated API, landed page files and Parquet exports."""
