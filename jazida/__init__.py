"""Jazida: a bronze, silver and gold lakehouse for retail data, written for PySpark."""

__version__ = "0.1.0"
