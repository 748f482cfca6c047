"""Readers for stored tables, zipped deliveries, county files, listings and code files."""
