"""Queries that validate, cast, aggregate and enrich orders."""
