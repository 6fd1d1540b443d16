"""Runnable jobs: read the tables from a folder, run operators, write results."""
