"""Structured Streaming builds of the silver till lines and the returns movements."""
