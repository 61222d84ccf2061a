"""Structured Streaming jobs fed by upload notifications."""
