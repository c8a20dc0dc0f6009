"""Ingest pages from the service into the warehouse tables."""
