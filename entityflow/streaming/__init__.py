"""Structured Streaming versions of the extraction pipeline and its monitors."""
