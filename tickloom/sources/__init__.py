"""Readers for landing tables, message topics and text files."""
