"""Schemas, input tables and job output folders."""
