"""Readers and writers for converting raw extracts into typed records."""
