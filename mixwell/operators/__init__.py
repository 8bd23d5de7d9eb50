"""Reusable DataFrame operators for transformation, aggregation and model fitting."""
