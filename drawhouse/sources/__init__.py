"""Readers and writers for input tables, JSON documents, the download folder and stored tables."""
