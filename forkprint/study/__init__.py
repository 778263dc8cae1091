"""Exploratory analysis: distributions, correlations, PCA and hypothesis tests."""
