"""Structured Streaming jobs: continuous bronze loads and continuously maintained views."""
