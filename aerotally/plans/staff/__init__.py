"""Employees, flight crew and the maintenance roster."""
