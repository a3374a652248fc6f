"""Forecasting models and their distributed training routines."""
