"""Reusable DataFrame transformations, independent of where the input tables are stored."""
