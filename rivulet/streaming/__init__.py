"""Micro-batch stream jobs with per-key state carried in versioned tables."""
