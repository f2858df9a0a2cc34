"""Readers and writers of order tables and delivered files."""
