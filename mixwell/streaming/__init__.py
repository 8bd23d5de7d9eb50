"""Structured Streaming queries that label, aggregate and train models on incoming vectors."""
