"""Reports on the stored runs, task runs and operations."""
