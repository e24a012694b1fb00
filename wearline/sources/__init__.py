"""Readers and writers for files, databases and tables persisted between job runs."""
