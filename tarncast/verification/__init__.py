"""Scoring forecasts against observations, and comparing models."""
