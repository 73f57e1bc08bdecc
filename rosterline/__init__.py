"""Rosterline: ingest, report on and protect user profiles with Apache Spark."""

__version__ = "0.1.0"
