"""Queries for configured jobs and their output sinks."""
