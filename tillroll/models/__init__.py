"""Segmentation, forecasting and offer models. Forecasts are returned alongside the holdout actuals."""
