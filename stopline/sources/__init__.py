"""Readers and writers for tables, topics, exports and image files."""
