"""Data quality reports of rows that violate a declared constraint."""
