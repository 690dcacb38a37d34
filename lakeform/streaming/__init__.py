"""Structured Streaming entry points: landing arrivals and device-ping streams."""
