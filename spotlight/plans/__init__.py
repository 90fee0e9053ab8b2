"""Composite jobs: each reads the input tables below a base folder and returns a DataFrame."""
