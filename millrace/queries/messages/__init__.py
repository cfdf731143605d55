"""Queries that read, parse and route raw messages."""
