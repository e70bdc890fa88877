"""Tickets, passengers and revenue."""
