"""Sinks: topic publishing, landing folders and catalog tables."""
