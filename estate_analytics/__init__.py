"""Spark jobs that load, protect and analyse the records of a portfolio of apartment buildings."""

__version__ = "0.1.0"
