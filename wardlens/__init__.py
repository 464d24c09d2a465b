"""Spark jobs that turn a registry of health facilities into a warehouse, reports and maps."""

__version__ = "0.1.0"
