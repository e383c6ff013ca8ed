"""Data splitting, training and evaluation for regression and classification models."""
