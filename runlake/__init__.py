"""Fetch, load, audit and analyse pipeline-execution metadata with Spark."""

__version__ = "0.2.0"
