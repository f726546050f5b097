"""Readers and writers for the input tables, the raw text archive, scratch tables and published results."""
