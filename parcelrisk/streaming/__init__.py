"""Continuous scoring of arriving requests with Structured Streaming."""
