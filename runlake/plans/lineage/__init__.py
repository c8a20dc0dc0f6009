"""The dependency graph of operations."""
