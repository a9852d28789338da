"""Readers for input tables and claim files, and tables with atomic writes."""
