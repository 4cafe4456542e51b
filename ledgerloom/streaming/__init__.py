"""Structured Streaming loader of the fact table."""
