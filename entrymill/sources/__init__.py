"""Readers for the entry collection, batch files and sink output."""
