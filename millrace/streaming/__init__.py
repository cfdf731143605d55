"""Structured Streaming query execution and stateful operators."""
