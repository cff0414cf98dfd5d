"""Readers: stored tables, text files as lines, flight CSV files and raw CSV lines."""
