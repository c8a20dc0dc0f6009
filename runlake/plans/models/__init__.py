"""Prediction, forecasting, clustering and scoring models trained on the stored tables."""
