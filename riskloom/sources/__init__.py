"""Readers, writers and table storage for any file system that Spark supports."""
