"""Native Spark column expressions for both batch and streaming queries."""
