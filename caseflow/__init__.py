"""Reporting, migration checks and operations monitoring for a case-management database, on Spark."""

__version__ = "0.1.0"
