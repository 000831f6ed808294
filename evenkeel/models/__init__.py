"""Lightweight models fitted to sales data with Spark aggregations: load forecasting and synthetic data generation."""
