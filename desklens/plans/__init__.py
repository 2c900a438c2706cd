"""Batch jobs: each reads stored data, applies operators and publishes tables or models."""
