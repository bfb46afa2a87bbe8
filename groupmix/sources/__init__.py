"""Readers and writers for tables, archives, workbooks, CSV, files and versioned outputs."""
