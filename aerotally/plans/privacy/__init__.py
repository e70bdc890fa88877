"""Encryption of passengers' birth dates."""
