"""Estimation, forecasting and clustering models trained on the catalogue."""
