"""Enrich web activity with domain reputation verdicts, on Spark tables and streams."""

__version__ = "0.1.0"
