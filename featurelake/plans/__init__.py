"""Whole jobs: each reads the landed tables from a folder and returns a DataFrame."""
