"""Readers: raw tables, text files, the partitioned click store, catalog tables, cell logs."""
