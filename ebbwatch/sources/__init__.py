"""Readers and writers for tables, exports, saved models and run records."""
