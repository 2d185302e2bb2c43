"""Idempotent batch jobs that validate inputs, apply operators and publish tables."""
