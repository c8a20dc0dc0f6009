"""Data quality checks on service responses, the changes a load would make, and the stored tables."""
