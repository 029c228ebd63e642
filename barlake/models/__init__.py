"""Statistical models for price bars: forecasts, classifiers, factors and portfolio weights."""
