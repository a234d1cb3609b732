"""Prediction and clustering models trained on air traffic data."""
