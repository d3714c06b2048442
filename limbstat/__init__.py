"""Spark jobs for prosthesis telemetry: CSV ingest, the signal mart, daily
reports and a versioned customer replica kept from a CRM change stream."""

__all__ = ["__version__"]
__version__ = "0.1.0"
