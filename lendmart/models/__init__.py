"""Prediction, forecasting and recommendation models trained on the library's data."""
