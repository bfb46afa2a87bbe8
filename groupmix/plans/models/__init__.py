"""Forecasts and machine learning models of supplier choice."""
