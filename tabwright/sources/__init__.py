"""Readers for tables and CSV files, and versioned output directories for job results."""
