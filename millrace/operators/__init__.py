"""DataFrame transformations: parsing, routing, validation, enrichment and running aggregates."""
