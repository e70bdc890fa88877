"""Sorted and bucketed copies of tables that act as indexes for common scans."""
