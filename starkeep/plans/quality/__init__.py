"""Data quality checks for source tables, staged files and dimension histories."""
