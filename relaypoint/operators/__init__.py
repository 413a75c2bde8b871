"""Operators: projections, limits, catalog steps and the record analytics."""
