"""Prediction and recommendation models trained on the feeds."""
