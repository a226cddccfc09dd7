"""Spark pipelines for public payroll data, from ingesting portal releases to looking up pay by email address."""

__version__ = "0.1.0"
