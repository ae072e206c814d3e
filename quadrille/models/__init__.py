"""Models for derived map layers: clustering of similar places, missing value imputation and forecasting."""
