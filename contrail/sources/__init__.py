"""Readers and writers for flight records, weather files and stored pages."""
