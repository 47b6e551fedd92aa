"""Warehouse definitions: the rules and load jobs for the bronze, silver and gold layers."""
