"""Forecasting and recommendation models trained on the carrier's historical data."""
