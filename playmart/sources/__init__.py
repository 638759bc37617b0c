"""Readers of the input tables and loaders of the raw JSON deliveries."""
