"""Smeltery transforms raw CRM and ERP extracts into a validated star schema with PySpark."""

__version__ = "0.1.0"
