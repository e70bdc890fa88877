"""Corpus operator tests. All texts, names, addresses and secrets in the test data are synthetic."""
