"""Readers and writers for source files, stored tables, exports and label files."""
