"""Queries that enrich users with their addresses and debounce updates."""
