"""Readers and writers: CSV lines and files, named tables, layer and batch tables, catalog scans, series."""
